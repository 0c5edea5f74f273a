"""Tweet tokenisation for model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the retweet prefix, URLs, mentions and hashtags.
_MARKUP_PATTERN = r"\Art(?= @)|https?://\S+|[@#][\p{L}\p{M}\p{N}_]+"
_WORD_OR_EMOJI_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def words() -> Column:
    """Tokenise the full text into lowercase words (in any script) and emoji, excluding URLs, mentions and hashtags."""
    lowercase_text = F.lower(F.coalesce("text", F.lit("")))
    return F.array_remove(
        F.regexp_extract_all(
            lowercase_text, F.lit(f"{_MARKUP_PATTERN}|({_WORD_OR_EMOJI_PATTERN})"), 1
        ),
        "",
    )


def normalised_hashtags() -> Column:
    """Return the tweet's hashtags, trimmed and lowercased."""
    return F.transform(
        F.array_compact(F.coalesce("hashtags", F.array())),
        lambda tag: F.lower(F.trim(tag)),
    )


def language_term() -> Column:
    """Return a single-element array with a language token, so that every tweet has at least one term."""
    return F.array(F.concat_ws("=", F.lit("language"), F.lower("language")))
