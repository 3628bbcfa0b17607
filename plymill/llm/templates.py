"""Normalise text to a template by replacing numbers, names and units with typed placeholders.

"Ann ran 5 km" and "Bo ran 12 miles" both become "NAME ran NUMBER UNIT". Tokens are classified
independently of context, so a passage has the same template wherever it is quoted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill.llm.expressions import (
    CJK_CHARACTER_PATTERN,
    find_all,
    let,
    map_sliding_windows,
)

# Templates encode placeholders with these codes and every other token as its 64-bit hash.
NUMBER, UNIT, NAME = 1, 2, 3

_TOKEN = (
    CJK_CHARACTER_PATTERN + r"|[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{N}%$€£¥°]"
)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency, percentage and temperature.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen usd eur gbp
    % percent ° degree degrees celsius fahrenheit
""".split()

# Common sentence-initial English words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how if in is it its let of on she so solve suppose that the their then there these they this to was we what
    when where which while who why with you
""".split()


def tokens(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols. ß is folded to ss to match its uppercase form."""
    return find_all(F.replace(text, F.lit("ß"), F.lit("ss")), _TOKEN)


def is_placeholder(symbol: Column) -> Column:
    return symbol.between(NUMBER, NAME)


def window_hashes(text: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` template symbols."""
    return _map_windows(
        text, width, lambda symbols, values, _: _window_hash(symbols, values)
    )


def token_windows(text: Column, width: int) -> Column:
    """Return the ``hash``, ``position``, ``symbols`` and hashed ``values`` of each window of ``width`` tokens."""

    def build_window_struct(
        symbols: list[Column], values: list[Column], position: Column
    ) -> Column:
        return F.struct(
            _window_hash(symbols, values).alias("hash"),
            position.alias("position"),
            F.array(*symbols).alias("symbols"),
            F.array(*map(F.xxhash64, values)).alias("values"),
        )

    return _map_windows(text, width, build_window_struct)


def _map_windows(
    text: Column,
    width: int,
    function: Callable[[list[Column], list[Column], Column], Column],
) -> Column:
    def apply_to_windows(words: Column, template: Column) -> Column:
        return map_sliding_windows(
            template,
            width,
            lambda symbols, position: function(
                symbols, [F.lower(words[position + i]) for i in range(width)], position
            ),
        )

    return let(
        tokens(text),
        lambda words: let(
            F.transform(words, _template_symbol),
            lambda template: apply_to_windows(words, template),
        ),
    )


def _template_symbol(token: Column) -> Column:
    def classify(word: Column) -> Column:
        is_name = (
            (word != token)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(SENTENCE_OPENERS)
        )
        return (
            F.when(word.between("0", "9~") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(F.xxhash64(word))
        )

    return let(F.lower(token), classify)


def _window_hash(symbols: list[Column], values: list[Column]) -> Column:
    """Hash the symbols, or the values if all are placeholders, which would match any list of numbers or names."""
    only_placeholders = reduce(and_, map(is_placeholder, symbols))
    return F.when(only_placeholders, F.xxhash64(*values)).otherwise(
        F.xxhash64(*symbols)
    )
