"""Random texts: the tokenizer and the counts equal the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from chisel.operators import counting, documents, terms
from chisel.operators.terms import Stopwords

# Characters whose handling differs between naive and full Unicode rules: final and
# medial sigma, dotted and dotless i, sharp s, a titlecase digraph, non-ASCII digits
# and spaces, the 30 delimiting marks and some that do not delimit, a zero-width
# space, an emoji and CJK. All were assigned before Unicode 13, so every runtime
# agrees on their properties.
ALPHABET = ("abcXYZ" "ÀÉÎéè" "ΣσςΑΒ" "İıI" "ßǅ" "0129" "٣५"
            " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0  　​"
            "()[]{}.!?,;:+=_\"'`~#@&*%€$§\\/-" "<>|^" "😀中文")

texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
STOP = ["abc", "σς", "ab"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_term_sets_follow_the_rules(spark, values):
    docs = spark.createDataFrame([(i, "C", v) for i, v in enumerate(values)],
                                 "line_id long, category string, text string")
    got = {r.line_id: sorted(r.terms) for r in
           terms.document_term_sets(docs, Stopwords.from_list(spark, STOP)).collect()}
    expected = {i: brute.term_set(v, set(STOP)) for i, v in enumerate(values)}
    assert got == expected


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "b", "Β", "A "]),
                          st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=40))
def test_counts_of_json_lines_follow_the_rules(spark, pairs):
    lines = [json.dumps({"category": c, "reviewText": t}, ensure_ascii=i % 2 == 0)
             for i, (c, t) in enumerate(pairs)]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    counts = counting.count_documents(documents.review_documents(frame),
                                      Stopwords.from_list(spark, STOP))
    got = {(r.kind, r.term, r.category): r.docs for r in counts.collect()}
    a, n_c, n = brute.counts(pairs, set(STOP))
    expected = {("t", t, c): d for (t, c), d in a.items()}
    expected.update({("c", None, c): d for c, d in n_c.items()})
    expected[("n", None, None)] = n
    assert got == expected
