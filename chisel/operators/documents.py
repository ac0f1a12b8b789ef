"""From raw input to documents: one ``(category, text)`` row per document that counts.

A document is a parsed record with a non-empty label. Labels are kept exactly as
written (no trimming, case folding or Unicode normalization), so ``Books``,
``books`` and ``Books `` are three categories. Missing text becomes the empty
string; a document without any term still counts towards the corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.functions import html as H
from chisel.functions import json as J

LABEL_FIELD = "category"
TEXT_FIELD = "reviewText"


def parse_once(lines: DataFrame, value: str, fields: list[str],
               keep: tuple[str, ...]) -> DataFrame:
    """``(*keep, _line, _r)`` with ``_r`` the line parsed as one JSON object (null if not).

    The parsed record comes out of a one-row ``explode_outer``: filters on it stay
    above the generator, so Catalyst cannot push them down to the scan as a second
    copy of the parse. Each line is parsed exactly once.
    """
    record = J.parse_object(F.col(value), fields)
    return lines.select(*keep, F.col(value).alias("_line"),
                        F.explode_outer(F.array(record)).alias("_r"))


def parse_review_lines(lines: DataFrame, value: str = "value",
                       label_field: str = LABEL_FIELD, text_field: str = TEXT_FIELD,
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rows of ``lines`` whose value is exactly one JSON object, with label and text.

    ``category`` is the label field when it is a JSON string, else null;
    ``review_text`` is the text field when it is a string, a number's JSON text
    when it is a number, else null. Other lines give no row.
    """
    parsed = parse_once(lines, value, [label_field, text_field], keep)
    return (parsed.where(F.col("_r").isNotNull())
            .select(*keep,
                    J.string_value(F.col("_r")[label_field]).alias("category"),
                    J.string_or_number_text(F.col("_r")[text_field], F.col("_line"),
                                            text_field).alias("review_text")))


def review_fields(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Label and text of every parsed review; null text becomes the empty string."""
    return parsed.select(*keep, "category",
                         F.coalesce(F.col("review_text"), F.lit("")).alias("text"))


def has_label(category: Column) -> Column:
    """A label counts when it is present and not the empty string."""
    return category.isNotNull() & (category != "")


def labelled_documents(fields: DataFrame) -> DataFrame:
    """The documents that count: rows with a non-empty label."""
    return fields.where(has_label(F.col("category")))


def review_documents(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Raw JSON review lines to documents ``(*keep, category, text)``."""
    return labelled_documents(review_fields(parse_review_lines(lines, value, keep=keep), keep))


def rejected_review_lines(lines: DataFrame, value: str = "value",
                          keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that give no document, with the reason: ``unparsable`` or ``unlabelled``."""
    record = F.col("_r")
    label = J.string_value(record[LABEL_FIELD])
    reason = (F.when(record.isNull(), F.lit("unparsable"))
              .when(~has_label(label) | label.isNull(), F.lit("unlabelled")))
    return (parse_once(lines, value, [LABEL_FIELD], keep)
            .select(*keep, reason.alias("reason"), F.col("_line").alias("value"))
            .where(F.col("reason").isNotNull()))


def audit_files(lines: DataFrame) -> DataFrame:
    """Per landing file: its lines, documents, rejected lines by reason, and repeats.

    Takes ``(line_id, file, arrived_at, value)``. A document is repeated when an earlier
    line, of any file, has the same value; earlier is by arrival, then by ``line_id``.
    Repeats are what is left of a file's documents once those that came first are taken
    off, so copies are combined before the shuffle, however many there are.
    """
    record = F.col("_r")
    document = record.isNotNull() & has_label(J.string_value(record[LABEL_FIELD]))
    number = {"lines": F.lit(True), "documents": F.col("document"), "unparsable": ~F.col("parsed"),
              "unlabelled": F.col("parsed") & ~F.col("document")}
    rows = (parse_once(lines, "value", [LABEL_FIELD], ("line_id", "file", "arrived_at"))
            .select("line_id", "file", "arrived_at", record.isNotNull().alias("parsed"),
                    document.alias("document"), F.when(document, F.sha2("_line", 256)).alias("digest")))
    per_value = rows.groupBy("file", "digest").agg(
        *[F.count_if(test).alias(name) for name, test in number.items()],
        F.min(F.struct("arrived_at", "line_id")).alias("first"))
    # An aggregate is tested, not the key: both uses then share one scan and shuffle.
    first = (per_value.where("documents > 0").groupBy("digest")
             .agg(F.min(F.struct("first", "file")).alias("origin"))
             .select(F.col("origin.file").alias("file"), *[F.lit(0).cast("long").alias(name) for name in number],
                     F.lit(1).cast("long").alias("new")))
    return (per_value.select("file", *number, F.lit(0).cast("long").alias("new")).unionByName(first)
            .groupBy("file").agg(*[F.sum(name).alias(name) for name in number], F.sum("new").alias("new"))
            .select("file", *number, (F.col("documents") - F.col("new")).alias("repeated")))


def table_documents(table: DataFrame, label: str, text: str,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents from a typed table: label column as is, null text as ''.

    Every input row is a document, repeated rows included, so copies count twice.
    """
    category = F.col(label).cast("string")
    return (table.select(*keep, category.alias("category"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
            .where(has_label(F.col("category"))))


def json_field_documents(lines: DataFrame, text_field: str, value: str = "value",
                         keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Labelled review lines whose text is another JSON field (such as ``summary``).

    The text is the field's string value, '' when missing, null or not a string.
    """
    parsed = parse_once(lines, value, [LABEL_FIELD, text_field], keep) \
        .where(F.col("_r").isNotNull())
    docs = parsed.select(
        *keep,
        J.string_value(F.col("_r")[LABEL_FIELD]).alias("category"),
        F.coalesce(J.string_value(F.col("_r")[text_field]), F.lit("")).alias("text"))
    return labelled_documents(docs)


RATING_FIELD = "overall"
RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def rating_documents(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Review lines labelled by star rating: a JSON number equal to 1..5 gives '1'..'5'.

    The ``category`` field is ignored; a missing, null, NaN, fractional or string
    rating gives no document. Text is the review text as for review documents.
    """
    parsed = parse_once(lines, value, [RATING_FIELD, TEXT_FIELD], keep)
    rating = J.number_value(F.col("_r")[RATING_FIELD])
    text = J.string_or_number_text(F.col("_r")[TEXT_FIELD], F.col("_line"), TEXT_FIELD)
    return (parsed.where(F.col("_r").isNotNull())
            .select(*keep,
                    F.when(rating.isin(*RATINGS), rating.cast("bigint").cast("string"))
                    .alias("category"),
                    F.coalesce(text, F.lit("")).alias("text"))
            .where(F.col("category").isNotNull()))


def labelled_by_join(table: DataFrame, labels: DataFrame, key: str, label: str,
                     text: str = "text") -> DataFrame:
    """Documents of ``table`` labelled by a column of a second table with the same key.

    Only keys present on both sides with a non-null label take part; the label is
    written as decimal text so that class 0 is a real category.
    """
    tagged = labels.select(key, F.col(label).cast("string").alias("category")) \
        .where(F.col("category").isNotNull())
    return (table.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(tagged, key, "inner")
            .select(key, "category", "text")
            .where(has_label(F.col("category"))))


def page_documents(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Raw HTML pages labelled by their declared language, with their visible text.

    Pages without a ``lang`` attribute on the ``<html>`` tag give no document.
    """
    return (pages.select(*keep, H.declared_language(F.col(html)).alias("category"),
                         F.coalesce(H.visible_text(F.col(html)), F.lit("")).alias("text"))
            .where(has_label(F.col("category"))))


def helpfulness_documents(records: DataFrame, votes: str = "helpful", text: str = "review_text",
                          keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Reviews labelled by reader votes ``[yes, total]``: ``helpful`` when most voters said yes.

    A review with no votes, a missing vote pair, or a pair that is not
    ``0 <= yes <= total`` gives no document. Repeated rows count as in
    :func:`table_documents`.
    """
    yes, total = F.get(F.col(votes), 0), F.get(F.col(votes), 1)
    valid = (F.size(F.col(votes)) == 2) & (total > 0) & (yes >= 0) & (yes <= total)
    label = F.when(valid, F.when(yes * 2 > total, F.lit("helpful")).otherwise(F.lit("unhelpful")))
    return (records.select(*keep, label.alias("category"),
                           F.coalesce(F.col(text), F.lit("")).alias("text"))
            .where(F.col("category").isNotNull()))
