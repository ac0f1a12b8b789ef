"""Finding benchmark items in training documents, with other numbers, names or units too.

A question can be copied under new parameters: "Tom has 3 apples" becomes "Ann has 5
apples". Texts are therefore reduced to templates, in which every number, name and unit
is a typed placeholder, and five-word windows of the templates are joined by hash. Only
capitals tell names, so a copy in other case has other names. A second form of each
window therefore spells them out, and a window is held if either form matches. A
document that holds enough of an item's windows is then aligned with the item: where
the templates agree, each value of the item should stand for one and the same value of
the document throughout. One exception can be a slip or two values that happened to be
equal; a chance likeness has more of them than values that agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.storage import stored

WINDOW_WORDS = 5
MIN_SHARE = 0.8

# Windows of benchmarks up to this many are sent to every executor (24 bytes each).
BROADCAST_WINDOWS = 1_000_000

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of measurement that may follow a number.
UNIT_WORDS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l gal s sec min h hr hrs hz khz mhz ghz "
              "kb mb gb tb w kw kwh v a j kj cal kcal pa kpa bar k c f usd eur gbp dollars dollar cents cent "
              "euros euro pounds pound meters meter metres metre kilometers kilometres kilometer kilometre "
              "miles mile feet foot inches inch grams gram kilograms kilogram litres litre liters liter "
              "seconds second minutes minute hours hour days day weeks week months month years year percent")

# A word: letters and digits, with marks inside that join them (3.5, 1,000, o'clock).
WORD_PATTERN = r"[\p{L}\p{N}]+(?:[.,:/'’-][\p{L}\p{N}]+)*"

# What stands before a capital letter inside a sentence: a character that ends none, and a space.
INSIDE_SENTENCE = r"(?<=[^.!?:\s]\s)"


def words(text: Column) -> Column:
    """The words of a text in order; names keep their capital, other words are lower-cased.

    A name is a capitalised word inside a sentence. ß is written ss, as capitals write it.
    Null gives an empty array.
    """
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("ß"), F.lit("ss"))
    marked = F.regexp_replace(plain, INSIDE_SENTENCE + r"(?=\p{Lu})", "\x01")
    return F.regexp_extract_all(marked, F.lit("\x01?" + WORD_PATTERN), F.lit(0))


def _folded(word: Column) -> Column:
    """One of :func:`words` in lower case, without the mark of a name."""
    return F.lower(F.replace(word, F.lit("\x01"), F.lit("")))


def template_word(word: Column, previous: Column | None = None) -> Column:
    """The template's word for one of :func:`words`."""
    number = word.rlike(r"^\x01?\p{N}")
    plain = F.when(number, F.lit(NUMBER)).when(word.startswith("\x01"), F.lit(NAME)).otherwise(F.lower(word))
    if previous is None:
        return plain
    unit = previous.rlike(r"^\x01?\p{N}") & _folded(word).isin(UNIT_WORDS.split())
    return F.when(unit, F.lit(UNIT)).otherwise(plain)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def template(words_of_text: Column) -> Column:
    """Template words of an array of words, as an array of equal length."""
    return _let(words_of_text, lambda w: F.zip_with(
        w, F.slice(F.concat(F.array(F.lit("")), w), 1, F.size(w)), template_word))


def _spelled(template: Column, words_of_text: Column) -> Column:
    """A template with its names spelled out."""
    return F.zip_with(template, words_of_text, lambda t, w: F.when(t == NAME, _folded(w)).otherwise(t))


def _windows(template: Column, size: int) -> Column:
    """Hash of each window of ``size`` template words; none if there are fewer words."""
    starts = F.when(F.size(template) >= size, F.sequence(F.lit(1), F.size(template) - size + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(template, at, size)))


def _with_windows(table: DataFrame, key: str, size: int) -> DataFrame:
    cut = _let(words(F.col("text")), lambda w: _let(template(w), lambda t: F.struct(
        w.alias("words"), t.alias("template"), _windows(t, size).alias("windows"),
        _let(_spelled(t, w), lambda s: _windows(s, size)).alias("spelled"))))
    return table.select(key, cut.alias("cut")).select(key, "cut.*")


def _forms(window: str) -> Column:
    """Both hashes of a window zipped from ``windows`` and ``spelled``, once if they are equal."""
    return F.array_distinct(F.array(F.col(window)["windows"], F.col(window)["spelled"]))


def contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, exactly or re-parameterised.

    Takes ``(doc_id, text)`` and ``(item_id, text)``; returns ``doc_id, item_id, share,
    changed_values``: the share of the item's windows that the document holds, at least
    ``min_share``, and how many of the item's values it replaced. An item with fewer words
    than a window is searched for as a whole and must keep its own values, which are too
    few to prove a likeness. Single words name nothing specific and never match, nor do
    null or empty texts. Repeated rows give one pair. Pairs whose replaced values mostly contradict each other
    are left out, unless ``min_share`` of the item's windows are there with their own values.
    """
    length = F.size(words(F.col("text")))
    short = benchmark.where((length > 1) & (length < window)).select(length.alias("length")).distinct().collect()
    found = _holding(documents, benchmark, window, min_share)
    for size in sorted(row["length"] for row in short):
        whole = _holding(documents, benchmark.where(length == size), size, 1.0)
        found = found.unionByName(whole.where("changed_values = 0"))
    return found


def _holding(documents: DataFrame, benchmark: DataFrame, window: int, min_share: float) -> DataFrame:
    """The pairs for benchmark items of at least ``window`` words."""
    items = stored(_with_windows(benchmark.select("item_id", "text"), "item_id", window)
                   .where(F.size("windows") > 0).dropDuplicates(["item_id", "windows", "spelled"]), "benchmark-windows")
    wanted = (items.select("item_id", F.explode(F.arrays_zip("windows", "spelled")).alias("both"))
              .select("item_id", F.col("both.windows").alias("asked"), F.explode(_forms("both")).alias("wanted")).distinct())
    needed = wanted.groupBy(F.col("item_id").alias("needed_id")).agg(F.countDistinct("asked").alias("needed"))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted, needed = F.broadcast(wanted), F.broadcast(needed)
    # An outer explode: the plain one would compute the windows a second time as a filter.
    windows = _let(words(F.col("text")), lambda w: _let(template(w), lambda t: F.array_union(
        _windows(t, window), _let(_spelled(t, w), lambda s: _windows(s, window)))))
    found = (documents.select("doc_id", F.explode_outer(windows).alias("window"))
             .join(wanted, F.col("window") == F.col("wanted"))
             .groupBy("doc_id", "item_id").agg(F.collect_set("asked").alias("held")))
    candidates = stored(
        found.join(needed, F.col("item_id") == F.col("needed_id"))
        .withColumn("share", F.size("held") / F.col("needed")).where(F.col("share") >= min_share)
        .select("doc_id", "item_id", "share", "needed"), "contaminated")
    return _consistent(documents, items, candidates, window, min_share)


def _consistent(documents: DataFrame, items: DataFrame, candidates: DataFrame, window: int,
                min_share: float) -> DataFrame:
    """Keep the candidates whose values mostly agree along their best alignment, and exact copies."""
    hit = candidates.select(F.col("doc_id").alias("hit_id")).distinct()
    texts = (documents.select("doc_id", "text").join(hit, F.col("doc_id") == F.col("hit_id"), "left_semi"))
    held = (_with_windows(texts, "doc_id", window)
            .select("doc_id", "words", F.posexplode_outer(F.arrays_zip("windows", "spelled")).alias("at", "both"))
            .select("doc_id", "at", F.explode(_forms("both")).alias("window"), F.slice("words", F.col("at") + 1, window).alias("words")))
    asked = (items.select("item_id", "words", "template", F.posexplode(F.arrays_zip("windows", "spelled")).alias("place", "both"))
             .select("item_id", "place", F.col("both.windows").alias("typed"), F.explode(_forms("both")).alias("asked"),
                     F.slice("words", F.col("place") + 1, window).alias("asked_words"),
                     F.slice("template", F.col("place") + 1, window).alias("asked_template")))
    slots = F.filter(F.transform(F.arrays_zip("asked_template", "asked_words", "words"), lambda w, i: F.struct(
        (F.col("place") + i).alias("slot"), w["asked_template"].isin(NUMBER, NAME, UNIT).alias("typed"),
        _folded(w["asked_words"]).alias("old"), _folded(w["words"]).alias("new"))), lambda s: s["typed"])
    aligned = (candidates.join(asked, "item_id")
               .join(held.withColumnRenamed("doc_id", "held_id"),
                     (F.col("doc_id") == F.col("held_id")) & (F.col("asked") == F.col("window")))
               .select("doc_id", "item_id", "share", "needed", (F.col("at") - F.col("place")).alias("offset"), "place",
                       "typed", slots.alias("slots")))
    # The windows of one copy of the item all lie at the same offset.
    unchanged = F.forall("slots", lambda s: s["old"] == s["new"])
    copies = (aligned.groupBy("doc_id", "item_id", "share", "needed", "offset")
              .agg(F.countDistinct("place").alias("windows"), F.collect_set(F.when(unchanged, F.col("typed"))).alias("exact"),
                   F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
              .withColumn("values", F.array_distinct(F.transform("slots", lambda s: F.struct(s["old"], s["new"]))))
              .withColumn("contradictions", F.size("values") - F.size(F.array_distinct("values.old")))
              .withColumn("changed_values", F.size(F.filter("values", lambda v: v["old"] != v["new"]))))
    # A slot stands against the others if only it replaces its value in this way.
    against = F.size(F.filter("slots", lambda s: F.exists("slots", lambda o: (o["old"] == s["old"]) & (o["new"] != s["new"]))
                              & ~F.exists("slots", lambda o: (o["old"] == s["old"]) & (o["new"] == s["new"])
                                          & (o["slot"] != s["slot"]))))
    pair = Window.partitionBy("doc_id", "item_id")
    exact = F.size(F.array_distinct(F.flatten(F.collect_set("exact").over(pair)))) / F.col("needed")
    best = pair.orderBy(F.desc("windows"), "contradictions", "offset")
    return (copies.withColumn("exact_share", exact).withColumn("place", F.row_number().over(best)).where("place = 1")
            .where((F.col("contradictions") <= 1) | (F.col("exact_share") >= min_share) | (2 * against <= F.size("slots")))
            .select("doc_id", "item_id", "share", "changed_values"))


def without_contamination(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; those without a ``doc_id`` stay."""
    hit = contaminated(documents, benchmark, **settings).select(F.col("doc_id").alias("hit_id")).distinct()
    return documents.join(hit, documents.doc_id == hit.hit_id, "left_anti")
