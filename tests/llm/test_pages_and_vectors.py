"""Page and vector operators on small made-up rows."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from parcelscope.llm import hilbert_search, host_paths, page_archive
from parcelscope.session import run_folder

PAGE = """<html><head><title>t</title></head><body class="home"><header>Top</header><nav><a href=/>Menu</a></nav>
<div class="post-{i}"><h1>Title &amp; {i}</h1><p>First   part<br>goes <b>on</b> here, at length.<p>Second.
<div class="comments"><p>A reader's remark that is longer than the article itself, by far, so that length alone misleads.</div></div>
<aside>Side</aside><form>Search</form><script>var a = "<p>no</p>";</script><footer>End</footer></body></html>"""


def pages(spark):
    rows = [(i, f"http://h.example.com/{i}", PAGE.format(i=i), "x") for i in range(5)]
    rows += [(8, "http://h.example.com/8", rows[2][2], "x"), (9, None, None, None), (10, "http://h.example.com/a b\n", "", "x")]
    rows += [(None, "u", rows[2][2], "x"), rows[0], (11, "v", "<div><p>cut <b", "x")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, path string")


def test_main_text(spark):
    found = {r.page_id: r.text for r in host_paths.extract_main_text(pages(spark)).collect()}
    for i in range(5):
        assert found[i] == f"Title & {i}\nFirst part goes on here, at length.\nSecond."
    assert found[9] == "" and found[10] == "" and found[11] == "cut"
    assert host_paths.extract_main_text(pages(spark)).count() == pages(spark).count()
    assert host_paths.extract_main_text(pages(spark).limit(0)).count() == 0


def article_texts(spark, *pages):
    rows = [(i, f"http://h.example.com/{i}", page) for i, page in enumerate(pages)]
    found = host_paths.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text.split("\n") for r in found.orderBy("page_id").collect()]


def test_whole_article_around_the_common_container(spark):
    long, short = "Long text goes on. " * 50, "Short text."
    body = f"<div class=body><p>{long}</p></div>"
    links = "<div class=more><a href=/1>Another story</a> <a href=/2>And another</a></div>"
    found = article_texts(
        spark,
        f"<body><p>Top<article><h1>Title</h1><p>Lead</p>{body}</article>",
        f"<body><p>Top<article><div class=a>{short}</div>{body}<div class=b>{short}</div></article><article class=card>Card</article>",
        f"<body><p>Top<article><p>{long}</p><div class=body>{short}</div></article>",
        f"<body><p>Top<main><h1>Title</h1><article>{body}</article>{links}</main>",
        f"<body><p>Top<div class=post><h1><a href=/>Title</a></h1><p>Lead</p>{body}{links}</div>",
        f"<body><p>Top<article><div class=body>{short}</div></article><div class=other><p>{long}</p></div>",
    )
    long = long.strip()
    assert found == [
        ["Title", "Lead", long], [short, long, short], [long, short], ["Title", long], ["Title", "Lead", long], [short, long]
    ]


def test_layout_wrappers_keep_their_article(spark):
    long = "Long text goes on. " * 50
    remarks = f"<div class=comments><article class=comment>{long * 2}</article></div>"
    found = article_texts(
        spark,
        f"<body><div class='content has-sidebar'><p>{long}</p><div class=sidebar>Side</div></div>",
        f"<body><div class='layout no-sidebar'><h2>Part</h2><p>{long}</p></div>",
        f"<body><div class='page header-2'><article><p>{long}</p><p class=share>Share</p></article></div>{remarks}",
        f"<body><form id=search><nav>Menu</nav><div class=x><p>{long}</p></div></form><footer>End</footer>",
        f"<body><article><header><h1>Title</h1></header><p>{long}</p></article>{remarks}<header>Top</header>",
    )
    long = long.strip()
    assert found == [[long], ["Part", long], [long], [long], ["Title", long]]


def test_surroundings_in_any_spelling_are_left_out(spark):
    long = "The article goes on about parcels and post offices. " * 8
    around = "".join(f"<div class='{name}'><p>Other words.</p></div>" for name in ("commentlist", "leftSidebar", "rightbar", "adBox"))
    found = article_texts(spark, f"<body>{around}<div class=mainColumn><h1>Title</h1><p>{long}</p></div>{around}")
    assert found == [["Title", long.strip()]]


def test_broken_markup_takes_time_in_proportion():
    def seconds(page):
        start = time.process_time()
        host_paths.blocks(page)
        return time.process_time() - start

    for piece, times in (('<a "', 40_000), ("<div><p>", 6_000), ("<div><p>word", 6_000), ("<!-- ", 40_000)):
        assert seconds(piece * times) < 5, piece
    deep = host_paths.blocks("<div><p>word " * 3000)
    assert sum(b.text.count("word") for b in deep) == 3000
    assert [b.text for b in host_paths.blocks("<p>a</p> b <!-- c <b")] == ["a", "b"]


def test_archives_round_trip(spark):
    folder = run_folder(spark, "archives")
    page_archive.write_archives(pages(spark), folder)
    rows = page_archive.read_archives(spark, folder).collect()
    html = {r.page_id: (r.html or "").encode() for r in pages(spark).collect()}
    assert len(rows) == pages(spark).count()
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == hashlib.sha256(html[r.page_id]).hexdigest()
        again = r.page_id in (8, None)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if again else ("response", None))
    raw = spark.read.format("warc").load(folder)
    assert raw.where(F.col("record_type") == "revisit").count() == 2
    assert spark.read.format("warc").option("payload", "false").load(folder).where("payload IS NOT NULL").count() == 0


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(8, 16))[rng.integers(0, 8, 3000)]
    vectors[100:120] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5050, [0.0] * 16, 1), (5100, [float("nan")] * 16, 1), (5150, [None] * 16, 1), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell int")
    found = hilbert_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query in range(0, 3000, 50):
        near = unit @ unit[query]
        near[query] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(score - near[i]) < 1e-12 for _, i, score in own)
        right += len({i for _, i, _ in own} & set(np.argsort(-near, kind="stable")[:5].tolist()))
    assert right >= 0.9 * 5 * 60 and len(found) == 300
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 50), key=lambda r: r.rank)] == [100, 101, 102, 103, 104]
    assert hilbert_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
