import base64
import hashlib
import io
import zipfile

import pytest

from basketlens.llm import web_archives
from basketlens.llm.page_text import extract_pages, main_text
from basketlens.llm.zip_ranges import members
from tests.llm.corpora import empty

PAGES = [(1, "http://a.example/x y", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "http://b.example", None), (4, "u", ""),
         (5, "u", "z" * 300_000), (6, "u", "WARC/1.1\r\n\r\nnot a header")]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_archives_give_back_every_payload(spark, pages, out_dir):
    packages = web_archives.write_packages(pages.coalesce(1), out_dir, package_bytes=600)
    listed = web_archives.find_packages(spark, out_dir)
    assert packages.count() == listed.count() > 1
    rows = {r.page_id: r for r in web_archives.read_records(listed).collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = max(i for i, _, h in PAGES if (h or "") == (html or ""))
        row = rows[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.refers_to) == (len(payload), None if same == page_id else same)
        assert row.payload == (payload if same == page_id else None)
    assert web_archives.read_records(web_archives.write_packages(empty(pages), out_dir + "/none")).count() == 0


def test_small_payloads_can_stay_whole(pages, out_dir):
    records = web_archives.read_records(web_archives.write_packages(pages, out_dir, least_revisit_bytes=1))
    assert {r.page_id for r in records.where("record_type = 'revisit'").collect()} == {1}


def test_zip_directory_with_64_bit_sizes():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("archive/a.warc", "w", force_zip64=True) as member:
            member.write(b"abc")
        package.writestr("b.txt", "x" * 50, zipfile.ZIP_DEFLATED)
    found = members(file, len(file.getvalue()))
    assert [(m.name, m.method) for m in found] == [("archive/a.warc", 0), ("b.txt", 8)]
    assert file.getvalue()[found[0].offset :][: found[0].size] == b"abc"
    with pytest.raises(ValueError):
        members(io.BytesIO(b"not a package"), 13)


LONG = "A sentence that is long enough, with commas, to count as a paragraph of the article."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
        (f"<header>Site</header><article><h1>T &amp; U</h1><p>{LONG}<p>Two\n  <b>bold</b>.</article><footer>f</footer>", f"T & U\n\n{LONG}\n\nTwo bold."),
        (f"<div id='sidebar'>{LONG}</div><div><p>{LONG}</p><p>{LONG}</p><form>mail</form></div>", f"{LONG}\n\n{LONG}"),
        (f"<article><p>{LONG}</p><div class='comments'><p>{LONG} I disagree.</p></div></article>", LONG),
        (f"<script>var t='</p>';</script><article><p>{LONG}<!-- no --></p></article><a title=\"x > y", LONG),
        ("<article><p>Short.</p></article>", "Short."),
        # Names and forms around or on the article itself.
        (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p></article><div class=sidebar><p>{LONG} No.</p></div></div>", LONG),
        (f"<div class='layout-sidebar'><div class='x-menu'><h1>T</h1><p>{LONG}</p><div id=comments>{LONG} {LONG}</div></div></div>", f"T\n\n{LONG}"),
        (f"<div class='no-sidebar'><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"{LONG}\n\n{LONG}"),
        (f"<form id=aspnet><div><p>{LONG}</p><label>Mail</label><input><select><option>A</select></div></form>", LONG),
        (f"<article class='post-7 category-search tag-social'><h1>T</h1><p>{LONG}</p></article>", f"T\n\n{LONG}"),
        (f"<article class='social-policy'><p>{LONG}</p></article><div class=related><p>{LONG[:40]}</p></div>", LONG),
        # Comments longer than the article, in elements of their own.
        (f"<article><p>{LONG}</p></article><section id=comments>" + f"<article class=comment><p>{LONG} I agree.</p></article>" * 5 + "</section>", LONG),
        (f"<div><h1>T</h1><p>{LONG}</p></div><div id=comments>" + f"<article><p>{LONG} I agree.</p></article>" * 5 + "</div>", f"T\n\n{LONG}"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_every_page_gets_a_row(pages):
    rows = {r.page_id: r for r in extract_pages(pages).collect()}
    assert len(rows) == len(PAGES) and rows[3].text == "" and rows[1].n_chars == 1
    assert extract_pages(empty(pages)).count() == 0
