"""Texts rearranged so that a model learns to fill in what is missing.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
The number of characters is counted by matches, and each text is then cut by a
pattern of its own, whose counted groups take exactly as many characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters counted by one match; the rest is counted one by one.
BLOCK = 1024


def count_characters(text: Column) -> Column:
    """Number of code points."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}")) * BLOCK
    return (blocks + F.regexp_count(F.substring(text, blocks + 1, F.lit(BLOCK)), F.lit("(?s)."))).cast("long")


def draws(doc_id: Column, seed: int, n: int) -> list[Column]:
    """``n`` numbers of 32 bits each, at most 8, that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def fill_in_middle(docs: DataFrame, seed: int = 1, percent_changed: int = 90, percent_suffix_first: int = 20) -> DataFrame:
    """Per document: ``doc_id``; ``n``, its number of code points; ``form``;
    ``prefix_chars`` and ``middle_chars``; and ``output``, the new text.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, which leaves the text as it is and the two numbers null. Empty
    texts and those that hold one of the marks are always plain. Null texts are
    empty. Equal ids are cut at equal draws, and null ids like an empty one.
    Other columns are ignored.
    """
    cut, other_cut, change, order = draws(F.col("doc_id"), seed, 4)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", count_characters(F.col("text")))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (change % 100 >= percent_changed)
    form = F.when(plain, "plain").when(order % 100 < percent_suffix_first, "spm").otherwise("psm")
    first, second = cut % (F.col("n") + 1), other_cut % (F.col("n") + 1)
    rows = rows.select("*", form.alias("form"), F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))

    pattern = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*)", "a", F.col("b") - F.col("a"))
    arranged = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    changed = F.col("form") != "plain"
    return rows.select(
        "doc_id", "n", "form", F.when(changed, F.col("a")).alias("prefix_chars"), F.when(changed, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(changed, F.regexp_replace("text", pattern, arranged)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` changed to ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


#: What the job fill_in_middle_texts returns.
FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS digest FROM documents
),
numbers AS (
    SELECT *, ('0x' || digest[1:8])::BIGINT AS h1, ('0x' || digest[9:16])::BIGINT AS h2,
           ('0x' || digest[17:24])::BIGINT AS h3, ('0x' || digest[25:32])::BIGINT AS h4 FROM drawn
),
cuts AS (
    SELECT *, least(h1 % (n + 1), h2 % (n + 1)) AS a, greatest(h1 % (n + 1), h2 % (n + 1)) AS b,
           CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h3 % 100 >= 90 THEN 'plain'
                WHEN h4 % 100 < 20 THEN 'spm' ELSE 'psm' END AS form FROM numbers
),
parts AS (
    SELECT *, substr(text, 1, a) AS prefix, substr(text, a + 1, b - a) AS middle, substr(text, b + 1) AS suffix FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form != 'plain' THEN a END AS prefix_chars, CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
