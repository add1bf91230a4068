"""Generate synthetic training data for the PII detector, for users without annotated data.

Each example is a fake PII value or a non-PII lookalike surrounded by filler words. In a format
string, # is a digit, ^ an uppercase letter, % a hex digit, & a base32 character, ? any letter or
digit, and ! the Luhn check digit. Y, M and D are a year, month and day, and W is a filler word.
"""

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit, split

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Common words. Some contain a context keyword as a substring, as happens in real text.
_FILLER_WORDS = (
    "the a of and to in is at for with on we our you please today again about morning garden "
    "weather notice nothing example tomorrow international understanding tell party hostel "
    "keyboard und der nicht wieder pour avec toujours para como siempre"
).split()
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
    "Y": [str(year) for year in range(1930, 2030)],
    "M": [f"{month:02}" for month in range(1, 13)],
    "D": [f"{day:02}" for day in range(1, 29)],
    "W": _FILLER_WORDS,
}


class ExampleTemplate(NamedTuple):
    """Value formats and the prefixes that may precede the value, both `|`-delimited.

    A template whose `kind` is None produces negative (non-PII) examples.
    """

    kind: str | None
    formats: str
    leads: str


_DATE_FORMATS = "Y-M-D|D.M.Y|M/D/Y"
_HEX_FORMATS = "|".join("%" * length for length in (16, 18, 24, 32, 40, 64))
_OBFUSCATED_EMAIL_FORMATS = (
    "W [at] W [dot] com|W(at)W.org|W.W at W dot net|W[at]W[dot]de"
)
_PLAIN_PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##"
_HARD_NEGATIVE_FORMATS = (
    "##########|#########|###-###-####|###-##-####|####-####-####-####"
)
_BIRTH_DATE_PREFIXES = (
    "born |born on |date of birth: |DOB |geboren am |né le |nacido el "
)
_PHONE_PREFIXES = (
    "phone |Phone: |call |call me on |Tel. |tél. |mobile: |fax |Handy |móvil "
)
_NUMBER_PREFIXES = (
    "order |Order no. |invoice |ISBN |SKU |part |serial |ticket #|ref: |pedido "
)
_SECRET_PREFIXES = (
    'password=|password: |pwd = |token = "|api_key=|secret: "|Passwort: |key = '
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate("email", _OBFUSCATED_EMAIL_FORMATS, "|mail |write "),
    ExampleTemplate(
        "ip",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|2###:%%%::%%%%|fe80::%%:%%%%",
        "|host ",
    ),
    ExampleTemplate("card", "4###.####.####.###!|5###.####.####.###!", "|card |Visa "),
    ExampleTemplate(
        "card",
        "4### #### #### ####|5###############",
        "card |credit card: |Visa |Karte ",
    ),
    ExampleTemplate("phone", _PLAIN_PHONE_FORMATS, f"|||{_PHONE_PREFIXES}"),
    ExampleTemplate(
        "phone",
        "##########|0### #######|0## #### ####|### ### ###|###-####",
        _PHONE_PREFIXES,
    ),
    ExampleTemplate("national_id", "###-##-####", "|SSN |social security number "),
    ExampleTemplate(
        "national_id", "#########|### ## ####", "SSN: |social security no. |tax id "
    ),
    ExampleTemplate(
        "bank_account",
        "^^## #### #### #### #### ##|^^##^^^^##############",
        "|IBAN |Konto ",
    ),
    ExampleTemplate("birth_date", _DATE_FORMATS, _BIRTH_DATE_PREFIXES),
    ExampleTemplate(
        "secret", f"{_HEX_FORMATS}|{'?' * 20}|{'?' * 32}|????????|W##", _SECRET_PREFIXES
    ),
    ExampleTemplate(
        "secret", f"AKIA{'&' * 16}|ghp_{'?' * 36}|sk-{'?' * 32}", "|||key |Bearer "
    ),
    ExampleTemplate(
        None, "##########|#########|########|################|978-#-###-#####-#", ""
    ),
    ExampleTemplate(None, _HARD_NEGATIVE_FORMATS, _NUMBER_PREFIXES),
    ExampleTemplate(
        None,
        "Y-Y|# ### ###|#.###.###|## ## ##|##.######|###-###|Y Y Y Y",
        "|total |page ",
    ),
    ExampleTemplate(
        None,
        "#.#|##|###|Y|#.##.#|#.#.####.####|##.#.#####.###",
        "|version |v|build |release ",
    ),
    ExampleTemplate(
        None,
        f"{_DATE_FORMATS}|M:D:D|Y-M-D M:D",
        "||on |published |updated: |date: |am |le ",
    ),
    ExampleTemplate(
        None,
        f"{_HEX_FORMATS}|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "||commit |sha256: |md5=|id=",
    ),
    ExampleTemplate(
        None,
        "W|WW|W-W|W_W_Y|//W.org/W/###|W.W|######",
        'W: |W = |W="|https:|note: |name=',
    ),
    ExampleTemplate(None, "W|WW", "the key: |secret: |token: "),
    ExampleTemplate(
        None, "^^## ^^^^ ^^^^ ^^^^|W-W-W-Y|%%::W|###.###.###.###.###", "|W "
    ),
)


def generate_annotated_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of (text, spans), deterministic for a given seed."""
    rng = random.Random(seed)
    examples_jsonl = lit(
        "\n".join(json.dumps(_generate_example(rng)) for _ in range(count))
    )
    lines_df = spark.range(1).select(explode(split(examples_jsonl, "\n")).alias("line"))
    repartitioned_df = lines_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.select(inline(array(from_json("line", ANNOTATED_SCHEMA))))


def _generate_example(rng: random.Random) -> dict:
    template = rng.choice(EXAMPLE_TEMPLATES)
    value = ""
    for symbol in rng.choice(template.formats.split("|")):
        choices = (
            _luhn_check_digit(value)
            if symbol == "!"
            else _ALPHABETS.get(symbol, symbol)
        )
        value += rng.choice(choices)
    prefix = rng.choice(template.leads.split("|")).replace(
        "W", rng.choice(_FILLER_WORDS)
    )
    if prefix[-2:-1].isalpha() and prefix.endswith(" "):
        prefix += rng.choice(["", "", "is ", "us at "])
    before = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(7)), prefix])
    suffix = '"' if prefix.endswith('"') else rng.choice(["", "", "", ".", ",", "!"])
    after = " ".join([suffix, *rng.choices(_FILLER_WORDS, k=rng.randrange(5))])
    span = {
        "kind": template.kind,
        "start": len(before),
        "end": len(before) + len(value),
    }
    return {"text": before + value + after, "spans": [span] if template.kind else []}


def _luhn_check_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    products = [digit * (2 - index % 2) for index, digit in enumerate(digits)]
    return str(-sum(product // 10 + product % 10 for product in products) % 10)
