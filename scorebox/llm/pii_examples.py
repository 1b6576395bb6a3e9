"""Synthetic training data for the PII detector, for users without labelled data.

Randomly generated PII and non-PII hard negatives are inserted between filler words, with or
without a preceding context keyword.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebox.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from scorebox.sources.shipping import ship_library

# Each template placeholder expands to one random character; `~` expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "^": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Templates labelled as PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~## @ ~.de",
        "~{at}~.fr",
    ),
    "ip": (
        "2001:^^^:^^^^::^^^:^^^^",
        "2a0^:^^^^:^^^:^^^^:^^:^^^^:^^^^:^^^",
        "%#.1##.%#.1##",
    ),
    "card": (
        "4############",
        "4###############",
        "5###.####.####.####",
        "5### #### #### ####",
    ),
    "phone": ("(%##) ###-####", "%##-###-####", "0% ## ## ## ##", "+% (%##) ###-####"),
    "ssn": ("%##-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "NL00&&&&##########",
    ),
    "secret": (
        "AKIA" + "&" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "AIza" + "*" * 35,
    ),
}
# Templates labelled as PII only when preceded by a context keyword of the same kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com",),
    "phone": ("%#########", "0%# #######", "%## ## ## ##", "%##-####", "0%###/######"),
    "ssn": ("%########", "%## ## ####"),
    "birthdate": ("19##-0%-1#", "2%.0%.19##", "%/1#/200#"),
    "secret": (
        *("^" * 18, "^" * 32, "^" * 40, "*" * 12, "*" * 24, "~##!", "~####"),
        *("^" * 320, ".".join(("*" * 36, "*" * 280, "*" * 43))),
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "978-#-###-#####-#",
        "%.##.#",
        "%.#.####.###",
        "%#:##:##",
        "19##-20##",
        "% ### ### ###",
    ),
    *(
        "%## %# %### % %# %##",
        "19## 19## 20## 20##",
        "%.########",
        "16###########",
        "%###-##",
    ),
    *(
        "1###############",
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        "~_~_~_~",
        "~-~-~-~-20##",
    ),
    *(
        "/~/~/~/~",
        "https://~.org/~/#####",
        "~: ~~",
        "~=~~",
        "key: ~~",
        "AB## #### #### ####",
    ),
    *("~~~~", "a::b", "abc::def"),
)
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ")
_ASSIGNMENT_SEPARATORS = ("=", ": ", ' = "', '="')


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` with labelled `spans`, deterministic for a given `seed`."""
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind string, start int, end int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(random.Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    ship_library(spark)
    return spark.range(count).mapInArrow(generate_batches, schema)


def _generate_example(rng: random.Random) -> dict:
    text = _random_filler(rng, rng.randrange(6))
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, prefix, value = _generate_labelled_value(rng)
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += (
            value + '"' * prefix.endswith('"') + rng.choice((" ", " ", " ", ", ", ". "))
        )
        text += _random_filler(rng, rng.choice((0, 3, 8)))
    return {"text": text.rstrip(), "spans": spans}


def _generate_labelled_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random `(kind, prefix, value)` tuple, where `kind` is None for non-PII values."""
    non_pii_prefix = rng.choice(
        ("", rng.choice(NON_PII_KEYWORDS) + rng.choice(_KEYWORD_SEPARATORS))
    )
    templates = rng.choice(
        (_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, None)
    )
    if templates is None:
        value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        return None, non_pii_prefix, value.upper() if rng.random() < 0.2 else value
    kind = rng.choice(list(templates))
    value = _fill_template(rng, rng.choice(templates[kind]))
    keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    separator = rng.choice(
        _ASSIGNMENT_SEPARATORS if kind == "secret" else _KEYWORD_SEPARATORS
    )
    if rng.random() < 0.5:
        return (
            kind,
            rng.choice((keyword, keyword.title(), keyword.upper())) + separator,
            _with_check_digits(kind, value),
        )
    if templates is _UNAMBIGUOUS_TEMPLATES:
        return kind, "", _with_check_digits(kind, value)
    return None, non_pii_prefix, value


def _with_check_digits(kind: str, value: str) -> str:
    """Set valid check digits on card numbers and IBANs. Other kinds are returned unchanged."""
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value


def _fill_template(rng: random.Random, template: str) -> str:
    return "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )


def _random_filler(rng: random.Random, n_words: int) -> str:
    return "".join(f"{_random_word(rng)} " for _ in range(n_words))


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice("bcdfghlmnprst") + rng.choice("aeiou") for _ in syllables)
