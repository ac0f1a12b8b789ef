"""Groups the spelling variants of a corpus's words.

Two words are near if they differ by exactly one inserted, deleted or replaced letter.
A rare word whose near word is much more common is taken as a variant of it.

Near words are found without comparing words. All beginnings of words are the nodes of a
trie, all endings those of a reversed one, and every node gets a number. A word is then
listed under pairs of numbers: for each place, the beginning before it and the ending
after it, once with the letter at that place skipped and once with nothing skipped. Two
words that skip a letter under the same pair differ by one replaced letter; a word that
skips one and a word that skips none differ by one inserted letter. A pair cannot hold
more words than the alphabet has letters, plus one, so no list grows with the corpus.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored

# Latin letters, with those of Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"

# Beginnings and endings of up to this many letters are shared by many words, so joins deal them out in parts.
SHORT_NODE = 2
PARTS = 64

# Longer beginnings and endings are told apart by a digest, which keeps very long words small.
LONGEST_SPELLED = 64


def ascii_lower(word: Column) -> Column:
    """Lower-cases A-Z and leaves other letters as they are."""
    return (F.when(F.octet_length(word) == F.length(word), F.lower(word))
            .otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)))


def document_words(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every word of every text, repeats included, with A-Z lower-cased."""
    found = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    return documents.select("doc_id", F.explode(found).alias("word")).select("doc_id", ascii_lower(F.col("word")).alias("word"))


def _cuts(words: DataFrame) -> DataFrame:
    """Every word's pairs of beginning and ending: ``(id, n, skips, counts, head, tail)``.

    Skipping any letter of a run of equal ones gives the same rest, so only the first of
    them ``counts`` when a rest is compared with whole words.
    """
    word, at = F.col("word"), F.col("at")
    letter = F.substring(word, at + 1, F.lit(1))
    placed = words.select("id", "n", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    return (placed.select(
        "id", "n", "word", "at", ((at == 0) | (letter != F.substring(word, at, F.lit(1)))).alias("counts"),
        F.explode(F.when(at < F.length("word"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
        .alias("skips"))
        .select("id", "n", "skips", (F.col("counts") | ~F.col("skips")).alias("counts"),
                _spelled(F.substring(word, F.lit(1), at)).alias("head"),
                _spelled(F.substring(word, at + 1 + F.col("skips").cast("int"), F.length(word))).alias("tail")))


def _spelled(part: Column) -> Column:
    return F.when(F.length(part) <= LONGEST_SPELLED, part).otherwise(F.sha2(part, 256))


def _with_node(cuts: DataFrame, words: DataFrame, part: str) -> DataFrame:
    """Replace the strings in the column ``part`` by the numbers of their trie nodes."""
    places = F.explode(F.sequence(F.lit(0), F.length("word")))
    string = {"head": F.substring("word", F.lit(1), F.col("at")),
              "tail": F.substring(F.col("word"), F.col("at") + 1, F.length("word"))}[part]
    nodes = stored(words.select("word", places.alias("at")).select(_spelled(string).alias("string")).distinct()
                   .withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parts = F.when(F.length("string") <= SHORT_NODE, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = F.when(F.length(part) <= SHORT_NODE, F.pmod(F.hash("id"), F.lit(PARTS))).otherwise(0)
    # Spark judges both sides by the few words they come from; taken for small, one would pass through the driver.
    return (cuts.withColumn("part", dealt)
            .join(nodes.select("string", "node", F.explode(parts).alias("of_part")).hint("merge"),
                  (F.col(part) == F.col("string")) & (F.col("part") == F.col("of_part")))
            .drop(part, "string", "part", "of_part").withColumnRenamed("node", part))


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` of each word of ``(id, n, word)`` that has near words.

    ``best`` is the near word with the largest ``n``, on a tie the smallest ``id``, as
    ``(n, minus)`` with ``minus`` the negated ``id``. Words must be distinct.
    """
    cuts = _with_node(_with_node(_cuts(words), words, "head"), words, "tail")
    listed = (cuts.groupBy("head", "tail").agg(F.collect_list(F.struct("id", "n", "skips", "counts")).alias("all"))
              .where(F.size("all") > 1))
    one = F.col("one")
    # Two words differ here if both skip a letter, or one does and is counted for it.
    near = F.filter("all", lambda other: (other["id"] != one["id"]) & (
        (other["skips"] & one["skips"]) | (other["counts"] & one["counts"])))
    return (listed.select("all", F.explode("all").alias("one")).select(one["id"].alias("id"), near.alias("near"))
            .where(F.size("near") > 0)
            .select("id", F.size("near").alias("found"),
                    F.array_max(F.transform("near", lambda w: F.struct(w["n"].alias("n"), (-w["id"]).alias("minus")))).alias("best"))
            .groupBy("id").agg(F.sum("found").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where the chain of forms that starts at each ``id`` of ``(id, form)`` ends.

    Every turn doubles the length of the chain that a row has followed.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("id").alias("at"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, F.col("root") == F.col("at"), "left")
                       .select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("id", "root")
        roots = roots.drop("moved")


def group_spellings(words: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of each distinct word that is long and common enough.

    ``words`` has one row per occurrence, in a column ``word``; nulls are no words and
    other columns are ignored. A word's ``form`` is its most common near word (on a tie
    the first in code-point order) if that occurs at least ``dominance`` times as often,
    else null. ``root`` is the last word reached from form to form, the word itself if it
    has none. Without words the result is empty.
    """
    common = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count))
    # Sorted first, so that ids are in the order of the words.
    listed = stored(common.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    found = stored(near_words(listed), "near-words")
    forms = (listed.join(found, "id", "left")
             .withColumn("form", F.when(F.col("best.n") >= dominance * F.col("n"), -F.col("best.minus"))))
    roots = _roots(forms.where("form is not null"))
    names = listed.select(F.col("id").alias("named"), F.col("word").alias("name"), F.col("n").alias("name_n"))
    return (forms.join(roots, "id", "left")
            .join(names.select(F.col("named").alias("form_id"), F.col("name").alias("form_word"), F.col("name_n").alias("form_n")),
                  F.col("form") == F.col("form_id"), "left")
            .join(names.select(F.col("named").alias("root_id"), F.col("name").alias("root_word")),
                  F.col("root") == F.col("root_id"), "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
