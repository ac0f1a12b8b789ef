"""Web pages as documents: declared language as the label, visible text only."""

from chisel.operators import documents
from chisel.operators.terms import Stopwords
from chisel.plans.pipeline import top_terms_of_documents

# Made-up pages for the test, including odd ones: no lang attribute, a script whose
# string holds a closing tag, a comment, entities and upper-case markup.
PAGES = [
    (1, '<!DOCTYPE html><html lang="fr"><head><title>Le chat</title>'
        '<script>var t="</p>";track(0);</script><style>p{margin:0}</style></head>'
        '<body><p>chat&amp;chien</p><!-- cache --></body></html>'),
    (2, "<HTML LANG='EN'><body><p>the cat&lt;dog&gt;</p><p>cat</p></body></HTML>"),
    (3, "<html><body><p>no language here</p></body></html>"),
    (4, '<html lang=""><body>empty</body></html>'),
    (5, None),
    (6, '<html lang="en-GB"><body>dog<br/>house</body></html>'),
]


def test_page_documents(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, html string")
    got = {r.page_id: (r.category, " ".join(r.text.split()))
           for r in documents.page_documents(pages).collect()}
    assert got == {
        1: ("fr", "Le chat chat&chien"),
        2: ("en", "the cat<dog> cat"),
        6: ("en-gb", "dog house"),
    }


def test_terms_by_page_language(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, html string")
    top = top_terms_of_documents(documents.page_documents(pages), Stopwords.from_list(spark, ["the"]))
    got = {(r.category, r.term) for r in top.collect()}
    assert ("fr", "chien") in got and ("en", "cat") in got and ("en-gb", "house") in got
    assert all(term != "track" and term != "margin" for _, term in got)
