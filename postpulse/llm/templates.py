"""Normalize text into a word template with typed placeholders for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, when

from postpulse.functions.text import any_term_pattern

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and ratio, split by whether they take a regular plural.
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne lb milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee peso degree
""".split()
_OTHER_UNITS = """
    inch inches foot feet mm cm m km ft mg g kg oz ml l sec min hr mph kph penny pence yen percent
""".split()
UNIT_WORDS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

# Pronouns vary with the name they refer to, so all are normalized to the same word.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# Words that often start an English sentence or question, so capitalization does not imply a name.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how i if in is it let now of on so solve suppose that the then there these this to
    was we what when where which while who why with you
""".split()

_RESERVED_WORDS = [*NUMBER_WORDS, *UNIT_WORDS, *PRONOUNS, *SENTENCE_OPENERS]

# A number with its separators, one Chinese or Japanese character, or a run of other letters.
_IDEOGRAPHS = r"぀-ヿ一-鿿"
_WORD = rf"[\p{{L}}\p{{M}}&&[^{_IDEOGRAPHS}]]+|\p{{N}}(?:[\p{{N}}.,]*\p{{N}})?|[{_IDEOGRAPHS}]"

# Multi-word slot values: "twenty-five", "3 million", "one hundred and six"; "Mary Ann Lee".
_WORD_SEPARATOR = r"(?:[ \n]++|-)"
_NUMERAL = rf"(?i:{any_term_pattern(NUMBER_WORDS)})(?!\p{{L}})"
_NUMERAL_SEPARATOR = f"(?i:(?<=hundred|thousand){_WORD_SEPARATOR}and)?{_WORD_SEPARATOR}"
_MULTIWORD_NUMBER = (
    rf"(?:\d++(?:\.\d++)?|{_NUMERAL})(?:{_NUMERAL_SEPARATOR}{_NUMERAL}){{1,12}}"
)
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NAME = rf"(?!(?i:{any_term_pattern(_RESERVED_WORDS)})(?!\p{{L}})){_CAPITALISED}"
_FULL_NAME = rf"(?={_CAPITALISED}{_WORD_SEPARATOR}\p{{Lu}}){_NAME}(?:{_WORD_SEPARATOR}{_NAME}){{1,2}}"


def extract_words(text: Column) -> Column:
    """Extract words and numbers verbatim, dropping punctuation and symbols.

    A multi-word number is a single element, as is a name of up to three words.
    """
    # Consume common trailing separators to avoid trying every regex alternative at each of them.
    return regexp_extract_all(
        text, lit(f"({_MULTIWORD_NUMBER}|{_FULL_NAME}|{_WORD})[ ,.]*+"), 1
    )


def canonicalize_word(word: Column, lowered: Column) -> Column:
    """Return the word's placeholder, or the lowercased word if none applies.

    Any non-reserved word that is capitalized but not all uppercase is treated as a name.
    """
    reserved_token = (
        when(lowered.isin(NUMBER_WORDS), NUMBER)
        .when(lowered.isin(UNIT_WORDS), UNIT)
        .when(lowered.isin(PRONOUNS), PRONOUNS[0])
        .otherwise(lowered)
    )
    multiword_token = when(
        word.rlike(rf"{_WORD_SEPARATOR}{_NUMERAL}\z"), NUMBER
    ).otherwise(NAME)
    return (
        when(lowered.isin(_RESERVED_WORDS), reserved_token)
        .when(
            word.contains(" ") | word.contains("\n") | word.contains("-"),
            multiword_token,
        )
        # Fast path: most words start with a-z and need no regex.
        .when((word >= "a") & (word < "{"), lowered)
        .when(word.rlike(r"^\p{Lu}\p{L}*?\p{Ll}"), NAME)
        .when(word.rlike(r"^\p{N}"), NUMBER)
        .otherwise(lowered)
    )
