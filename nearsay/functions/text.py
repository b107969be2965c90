"""Array expressions for extracting sentences, tokens, words and entity mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence and token patterns expected by the pretrained models. The possessive quantifier avoids
# a stack overflow on long hyphenated sequences.
SENTENCE = r"[^.!?\n]+[.!?]*"
TOKEN = r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*+|[^\p{L}\p{M}\p{N}\p{Z}\t\n\r]"


def split_sentences(text: Column, pattern: str = SENTENCE) -> Column:
    """Extract the sentences matching ``pattern``, trimming spaces and dropping empty results."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_remove(F.transform(matches, lambda match: F.trim(match)), "")


def tokenize(text: Column, pattern: str = TOKEN) -> Column:
    """Split text into words, keeping inner apostrophes and hyphens. Any other visible character is its own token."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def spaced_words(text: Column) -> Column:
    """Replace non-letter sequences with spaces and lowercase the result."""
    # Lowercase last, because it can turn a letter into a letter plus a combining mark.
    return F.lower(F.regexp_replace(text, r"[^\p{L} ]+", " "))


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words, where a word is a sequence of letters."""
    return F.array_remove(F.array_distinct(F.split(spaced_words(text), " ")), "")


def is_word(token: Column) -> Column:
    """Check whether the token consists of letters only."""
    return token.rlike(r"\A\p{L}++\z")


def normalize_token(token: Column, lowercase: bool = False) -> Column:
    """Strip non-letters from a token and optionally lowercase it. The result may be empty."""
    letters = F.regexp_replace(token, r"\P{L}+", "")
    return F.lower(letters) if lowercase else letters


def mentions_of(tokens: Column, tags: Column) -> Column:
    """Decode a sentence's BIO tags into mention structs of ``begin_idx``, ``end_idx``, ``label`` and ``entity``.

    A mention of type X starts at ``B-X``, or at an ``I-X`` that does not continue a mention of that
    type, and includes the ``I-X`` tokens that immediately follow.
    """

    def is_continuation(index: Column) -> Column:
        expected_tag = F.regexp_replace(F.get(tags, index - 1), r"\AB-", "I-")
        return F.get(tags, index).eqNullSafe(expected_tag)

    def build_mention(begin: Column, end: Column) -> Column:
        return F.struct(
            begin.alias("begin_idx"),
            end.alias("end_idx"),
            F.substr(tags[begin], F.lit(3)).alias("label"),
            F.array_join(
                F.transform(F.sequence(begin, end), lambda index: tokens[index]), " "
            ).alias("entity"),
        )

    def extract_mentions(entity_indices: Column) -> Column:
        begin_indices = F.filter(entity_indices, lambda index: ~is_continuation(index))
        end_indices = F.filter(
            entity_indices, lambda index: ~is_continuation(index + 1)
        )
        return F.zip_with(begin_indices, end_indices, build_mention)

    masked_indices = F.transform(
        tags,
        lambda tag, index: F.when(
            F.left(tag, F.lit(2)).isin("B-", "I-"), index
        ).otherwise(-1),
    )
    # Wrap the indices in a single-element array so they are evaluated once despite being used twice.
    return F.transform(F.array(F.array_remove(masked_indices, -1)), extract_mentions)[0]


def collect_ordered_list(order_by: str, value: Column) -> Column:
    """Aggregate the non-null values into an array, sorted by the ``order_by`` column."""
    entries = F.collect_list(
        F.when(value.isNotNull(), F.struct(order_by, value.alias("value")))
    )
    return F.sort_array(entries)["value"]
