"""Convert text to a template: its tokens, with typed placeholders for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# Matches a word, a number with its separators, or a single kana, ideograph, or currency, percent or degree symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\u3040-\u9FFF]]++|[0-9]++(?:[.,][0-9]++){0,8}+|[\u3040-\u9FFF\p{Sc}%°]"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, currency, percentage and temperature.
UNIT_WORDS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres
    meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg milligram milligrams gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters millilitre millilitres liter liters litre litres cup cups pint pints gallon gallons
    sec second seconds min minute minutes h hr hour hours day days week weeks month months year years mph kph
    $ € £ ¥ ₹ usd eur gbp dollar dollars cent cents euro euros yen rupee rupees
    % percent ° degree degrees celsius fahrenheit kelvin
""".split()


def extract_tokens(text: Column) -> Column:
    """Extract words, numbers and unit symbols verbatim. All other characters are treated as delimiters."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def template_word(token: Column, lowered: Column) -> Column:
    """Return the token's placeholder, or the lowercased token if it has none.

    Every mixed-case word is treated as a name, because a name is indistinguishable from other words at the start
    of a sentence. Uppercase words are not, so that all-caps text keeps its wording.
    """
    return (
        F.when((token < ":") & (token >= "0") | lowered.isin(NUMBER_WORDS), NUMBER)
        .when(lowered.isin(UNIT_WORDS), UNIT)
        .when((token != lowered) & (token != F.upper(token)), NAME)
        .otherwise(lowered)
    )
