"""Distinguish person names from other capitalized words using corpus statistics and only built-in Spark SQL functions.

A title, greeting, signature or email local part such as ``ann.lee@`` is a cue that a run of words is a name. Words that
appear with a cue often enough are treated as names across the corpus, in addition to the known given names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import DOCUMENT_KEY_COLUMNS, stored
from tillwise.llm.pii_entities import GIVEN_NAMES, TITLE_CUE
from tillwise.operators.joins import lookup

KNOWN_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()

# In a large corpus any word may follow a title by chance, so a name needs a cue in more than this fraction of its runs.
_CUE_RATE_THRESHOLD = 0.02
_WORDS_AFTER_GIVEN_NAME = 2


def extract_name_words(name_runs: DataFrame, emails: DataFrame) -> DataFrame:
    """Return each ``word`` that is part of a name anywhere in its document, with the index (``place``) of its run.

    ``name_runs`` holds the cue in ``lead`` and the words in ``value``. ``emails`` holds the address in ``value``.
    """
    words = stored(_with_cues(name_runs, emails))
    lexicon = stored(
        words.groupBy("word").agg(
            F.count("*").alias("count"),
            (
                F.col("word").isin(*KNOWN_GIVEN_NAMES)
                | _exceeds_cue_rate("shown_given", "NOT is_last")
            ).alias("is_given"),
            _exceeds_cue_rate("shown_surname", "is_last AND word_no > 0").alias(
                "is_surname"
            ),
            F.expr("2 * count_if(is_last AND word_no = 0) > count(*) AS stands_alone"),
        )
    )
    run_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "place").orderBy("word_no")
    starts_name = F.expr(
        "shown_given OR shown_surname OR is_given AND (is_greeted OR NOT is_last)"
    )
    # Treat the word before a surname as a given name, unless it mostly appears alone, as sentence-initial words do.
    precedes_surname = F.lead(F.expr("is_surname AND is_last"), default=False).over(
        run_window
    ) & ~F.col("stands_alone")
    in_name = F.bool_or(starts_name).over(
        run_window.rowsBetween(-_WORDS_AFTER_GIVEN_NAME, 0)
    )
    return (
        lookup(words, lexicon, "word", key_counts=lexicon)
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .withColumn(
            "in_name",
            in_name
            | precedes_surname
            | F.expr("is_surname AND is_last AND word_no > 0"),
        )
        .withColumn(
            "in_name",
            F.bool_or("in_name").over(
                Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "word")
            ),
        )
        .filter("in_name")
        .select(*DOCUMENT_KEY_COLUMNS, "place", "word")
    )


def _exceeds_cue_rate(cue_condition: str, baseline_condition: str) -> Column:
    return F.expr(
        f"count_if({cue_condition}) > {_CUE_RATE_THRESHOLD} * count_if({baseline_condition})"
    )


def _with_cues(name_runs: DataFrame, emails: DataFrame) -> DataFrame:
    """Explode runs into capitalized words, flagging those that a cue or email marks as a given name or surname."""
    mailbox = F.regexp_extract(
        F.translate(F.lower("value"), "_", "."), r"^(\p{L}+\.\p{L}+)\d*@", 1
    )
    mailboxes = stored(
        emails.select(
            mailbox.alias("mailbox"), F.lit(True).alias("has_mailbox")
        ).distinct()
    )
    capitalized_words = F.filter(
        F.split("value", " "), lambda word: word.rlike(r"^\p{Lu}.*[^.]$")
    )
    tokenized_runs = name_runs.withColumn("words", capitalized_words).withColumn(
        "mailbox",
        F.expr("lower(try_element_at(words, -2) || '.' || element_at(words, -1))"),
    )
    runs_with_mailbox_flag = lookup(
        tokenized_runs.filter("mailbox IS NOT NULL"), mailboxes, "mailbox", "left"
    )
    return (
        runs_with_mailbox_flag.unionByName(
            tokenized_runs.filter("mailbox IS NULL"), allowMissingColumns=True
        )
        .withColumns(
            {
                "is_titled": F.col("lead").rlike(TITLE_CUE),
                "is_greeted": F.col("lead") != "",
            }
        )
        .selectExpr("*", "posexplode(words) AS (word_no, word)")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "place",
            "word_no",
            "word",
            "is_greeted",
            "word_no = size(words) - 1 AS is_last",
            "has_mailbox IS TRUE AND word_no + 2 >= size(words) AS is_mailed",
            "is_titled OR is_mailed OR is_greeted AND size(words) > 1 AS shown",
            "shown AND NOT is_last AS shown_given",
            "shown AND is_last AS shown_surname",
        )
    )
