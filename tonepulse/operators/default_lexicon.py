"""A small English word lexicon, for jobs that are started without one of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonepulse.schemas import LEXICON

#: Tone words by polarity in hundredths.
TONE_WORDS = {
    90: "amazing awesome brilliant excellent fantastic perfect superb wonderful",
    70: "beautiful delighted great happy impressive joy love loved loves",
    50: "enjoy enjoyed fun glad good nice pleased proud thanks win",
    30: "better calm clean easy fair fresh hope interesting useful",
    -30: "bored boring confusing difficult late noisy slow tired worse",
    -50: "annoying bad broken fail failed lost poor sad sorry wrong",
    -70: "angry disappointed disappointing hate hated hates painful ugly useless",
    -90: "awful disgusting dreadful horrible terrible worst",
}
#: Words that strengthen or weaken the tone word after them, by factor in hundredths.
INTENSIFIERS = {150: "extremely incredibly really so too very", 60: "barely fairly slightly somewhat"}


def default_lexicon(spark: SparkSession) -> DataFrame:
    """The built-in lexicon as a table of word, polarity and intensity."""
    tone = [(word, polarity, None) for polarity, words in TONE_WORDS.items() for word in words.split()]
    boost = [(word, None, factor) for factor, words in INTENSIFIERS.items() for word in words.split()]
    return spark.createDataFrame(tone + boost, LEXICON)
