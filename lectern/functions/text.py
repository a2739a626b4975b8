"""Text expressions for typesetting answers and estimating reading time.

Everything here is a built-in Spark expression, so it runs inside generated
code on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typographic quotes and the caret, and what they become before escaping.
QUOTES_FROM = "’‘“”^"
QUOTES_TO = "''\"\" "
# Characters kept by the cleaner: U+0020 to U+00FF; everything else is deleted.
UNSUPPORTED = "[^\\x{20}-\\x{FF}]"
# HTML entities replaced before escaping, with their space-padded forms.
ENTITIES = (("&amp;", " \\& "), ("&gt;", " > "), ("&lt;", " < "))
# Characters preceded by a backslash in the typeset text.
MARKUP = "([&%$#_{}~^\\\\])"
# Guillemets and the macros that replace them.
GUILLEMETS = (("«", " \\og "), ("»", " \\fg "))
# A run of spaces directly before a full stop or a comma.
SPACE_BEFORE_PUNCT = " +([.,])"

# Words are maximal runs of these characters (digits 2 to 9 and accented
# letters split words); every non-empty answer also costs a fixed number.
WORD_PATTERN = "[A-Za-z01]+"
WORDS_PER_ANSWER = 10
WORDS_PER_MINUTE = 150
SHORT_LABEL = "moins de 1"
# Words of any language, for comparing wording.
PLAIN_WORD = "[\\p{L}\\p{M}\\p{Nd}]+"

# Questions shorter than this, or the follow-up question below, show their
# answer without the question.
BARE_QUESTION_LENGTH = 25
FOLLOW_UP_QUESTION = "Si oui, de quelle manière ?"
YES_NO = ("oui", "non")
# A value of three characters besides white space around it, as yes and no are.
THREE_CHARACTERS = "(?U)\\A\\s*(\\S{3})\\s*\\z"
# A sentence break in free text: '. ' becomes a forced line break.
SENTENCE_BREAK = ".\\newline\r\n"

# Non-white-space test: Unicode white space (tab, newline, no-break space...)
# does not count as text.
HAS_TEXT = "(?U)\\S"

# Chapter titles of the four themes.
THEME_LABELS = {
    "1": "Démocratie et citoyenneté",
    "2": "Transition écologique",
    "3": "Fiscalité et dépenses publiques",
    "4": "Organisation de l'État et des services publics",
}
THEMES = ("1", "2", "3", "4")


def clean_text(col: Column) -> Column:
    """Clean one text for typesetting.

    In order: NULL gives ''; typographic quotes become ASCII and ``^`` a
    space; characters above U+00FF, then below U+0020, are deleted; three
    HTML entities are replaced; markup characters get a backslash; guillemets
    become macros; spaces before ``.`` and ``,`` go; a text longer than one
    character gets an upper-case first character.
    """
    out = F.translate(F.coalesce(col, F.lit("")), QUOTES_FROM, QUOTES_TO)
    out = F.regexp_replace(out, UNSUPPORTED, "")
    for entity, replacement in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(replacement))
    out = F.regexp_replace(out, MARKUP, "\\\\$1")
    for mark, macro in GUILLEMETS:
        out = F.replace(out, F.lit(mark), F.lit(macro))
    out = F.regexp_replace(out, SPACE_BEFORE_PUNCT, "$1")
    return F.when(F.length(out) > 1,
                  F.concat(F.upper(F.substring(out, 1, 1)), F.substring(out, 2, 1 << 30))
                  ).otherwise(out)


def has_text(col: Column) -> Column:
    """True when the value holds a character other than white space."""
    return col.isNotNull() & col.rlike(HAS_TEXT)


def word_count(responses: Column) -> Column:
    """Words of a contribution: per non-empty answer, a fixed cost plus its word runs."""
    answered = F.filter(responses, lambda r: r["formatted_value"].isNotNull()
                        & (r["formatted_value"] != F.lit("")))
    return F.aggregate(
        answered, F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.lit(WORDS_PER_ANSWER)
        + F.regexp_count(r["formatted_value"], F.lit(WORD_PATTERN)))


def plain_words(col: Column) -> Column:
    """Runs of letters, combining marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(col), F.lit(PLAIN_WORD), 0)


def reading_minutes(words: Column) -> Column:
    return F.floor(words / F.lit(WORDS_PER_MINUTE)).cast("bigint")


def reading_label(words: Column) -> Column:
    """Minutes as text, or the short label up to one minute's worth of words."""
    return F.when(words > F.lit(WORDS_PER_MINUTE),
                  reading_minutes(words).cast("string")).otherwise(F.lit(SHORT_LABEL))


def first_ten(col: Column) -> Column:
    """Day part of a ``YYYY-MM-DD HH:MM:SS`` text, never parsed."""
    return F.substring(col, 1, 10)


def answer_kind(question: Column, value: Column) -> Column:
    """``bare``, ``yes_no`` or ``free_text`` layout of one answer."""
    return (F.when(question.isNull() | (F.length(question) < BARE_QUESTION_LENGTH)
                   | (question == F.lit(FOLLOW_UP_QUESTION)), F.lit("bare"))
            .when(F.lower(value).isin(*YES_NO), F.lit("yes_no"))
            .otherwise(F.lit("free_text")))


def break_sentences(col: Column) -> Column:
    return F.replace(col, F.lit(". "), F.lit(SENTENCE_BREAK))


def theme_of(reference: Column) -> Column:
    return F.substring(reference, 1, 1)


def theme_label(theme: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in THEME_LABELS.items() for x in kv])
    return F.try_element_at(mapping, theme)


def themes_column() -> Column:
    """The four themes as an array, to explode one row per recipient and theme."""
    return F.array(*[F.lit(t) for t in THEMES])
