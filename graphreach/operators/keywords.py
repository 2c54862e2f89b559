"""Words that set one group of texts apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import rounded_score
from ..session import partitions_for
from .iterate import materialize
from .suggestions import best_rows

#: A run of letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"
#: Texts whose words one task counts.
TEXTS_TOGETHER = 20_000


def keywords(texts: DataFrame, state_folder: str, most: int = 10) -> DataFrame:
    """[group, rank, word, texts, score]: the words of each group with the highest score above 0.

    ``texts`` is [group, text]. A word counts once for each text that holds it, in any case. Its score is that count times the
    log of all groups with words over those that have this one, so a word that all groups use scores 0. Scores are compared at ten
    decimals, and the smaller word wins a tie. Null and empty texts hold no words. With more texts there are more tasks, not larger ones.
    """
    parts = partitions_for(texts, TEXTS_TOGETHER)
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    counts = materialize(texts.sparkSession, texts.select("group", F.explode(words).alias("word"))
                         .repartition(parts, "group", "word").groupBy("group", "word")
                         .agg(F.count(F.lit(1)).alias("texts")), f"{state_folder}/word-counts")
    groups = counts.select("group").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < groups)
    scored = (counts.repartition(parts, "word").join(spread, "word")
              .withColumn("score", F.col("texts") * F.log(F.lit(float(groups)) / F.col("n"))))
    return (best_rows(scored.repartition(parts, "group"), "group", [F.desc(rounded_score("score")), F.asc("word")], most)
            .select("group", "rank", "word", "texts", "score"))
