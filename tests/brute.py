"""A plain-Python, row-at-a-time version of term selection, used only as a test oracle.

It follows the rules directly (Python's json module, str.lower, one regular
expression) with no Spark, so the distributed plans can be checked against it.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

DELIMITERS = re.compile(r"[\s\d()\[\]{}.!?,;:+=_\"'`~#@&*%€$§\\/\-]+")


def parse_line(value):
    """(category, review_text) of a line that is one JSON object, else None."""
    try:
        record = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(record, dict):
        return None
    category = record.get("category")
    category = category if isinstance(category, str) else None
    text = record.get("reviewText")
    if isinstance(text, bool) or not isinstance(text, (str, int, float)):
        text = None
    elif not isinstance(text, str):
        text = json.dumps(text)
    return category, text


def pieces(text):
    return [p for p in DELIMITERS.split(text.lower()) if p != ""]


def tokens(text):
    return [p for p in DELIMITERS.split(text.lower()) if len(p) >= 2]


def stopword_set(lines):
    return {line.strip().lower() for line in lines if line.strip()}


def term_set(text, stopwords):
    return sorted({t for t in tokens(text) if t not in stopwords})


def counts(docs, stopwords):
    """docs: iterable of (category, text). Returns (a, n_c, n) with a[(term, cat)]."""
    a, n_c, n = Counter(), Counter(), 0
    for category, text in docs:
        n += 1
        n_c[category] += 1
        for term in term_set(text, stopwords):
            a[(term, category)] += 1
    return a, n_c, n


def chi_square(a, df, n_c, n):
    diff = float(a * n - df * n_c)
    return float(n) * (diff * diff) / (float(df * (n - df)) * float(n_c * (n - n_c)))


def scores(a, n_c, n):
    df = Counter()
    for (term, _), docs in a.items():
        df[term] += docs
    out = {}
    for (term, category), docs in a.items():
        if category in n_c and df[term] < n and n_c[category] < n:
            out[(category, term)] = chi_square(docs, df[term], n_c[category], n)
    return out


def top_terms(score_map, k=75):
    per = defaultdict(list)
    for (category, term), chi2 in score_map.items():
        per[category].append((-chi2, term))
    result = []
    for category, items in per.items():
        for rank, (neg, term) in enumerate(sorted(items)[:k], start=1):
            result.append((category, rank, term, -neg))
    return result


def code_point_key(s):
    return [ord(ch) for ch in s]


def report(top):
    per = defaultdict(list)
    for category, rank, term, chi2 in top:
        per[category].append((rank, f"{term}:{chi2:.4f}"))
    lines = []
    for category in sorted(per, key=code_point_key):
        lines.append(" ".join([category] + [p for _, p in sorted(per[category])]))
    lines.append(" ".join(sorted({t for _, _, t, _ in top}, key=code_point_key)))
    return lines


def is_finite_rating(value):
    return (isinstance(value, (int, float)) and not isinstance(value, bool)
            and not math.isnan(value) and value in (1, 2, 3, 4, 5))
