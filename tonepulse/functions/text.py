"""Text tokens shared by the scorer and the word reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or one of the punctuation marks
# the scorer reads; everything else, combining marks included, separates.
TOKEN_PATTERN = r"\p{L}+|[.,;?!]"
WORD_PATTERN = r"\p{L}+"
# Unicode White_Space at either end of a string.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
_ONLY_WHITE_SPACE = r"^\p{IsWhite_Space}*$"


def normalise_for_tokens(text: Column) -> Column:
    """Lower-case the text and spell out the n't contraction as ' not'."""
    return F.replace(F.lower(text), F.lit("n't"), F.lit(" not"))


def tokens(text: Column) -> Column:
    """Scorer tokens of a text, in order, as an array of strings."""
    return F.regexp_extract_all(normalise_for_tokens(text), F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Letter tokens only: the words the word-frequency reports count."""
    return F.regexp_extract_all(normalise_for_tokens(text), F.lit(WORD_PATTERN), 0)


def strip_white_space(text: Column) -> Column:
    """Remove Unicode White_Space at both ends; zero-width characters stay."""
    return F.regexp_replace(text, _EDGE_WHITE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True when the text is empty or only Unicode White_Space."""
    return text.rlike(_ONLY_WHITE_SPACE)


def code_points(text: Column) -> Column:
    """Length in Unicode code points, so a decomposed accent counts twice."""
    return F.char_length(text)
