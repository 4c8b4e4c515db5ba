"""Generate synthetic training data for the span classifier when a corpus has no labels.

Synthetic PII and hard negatives are inserted into passages of real text, with and without preceding cue words.
All values are randomly generated; none comes from a real person.
"""

import random
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, substring

from reelkin.llm.documents import bounded_sample, text_or_empty
from reelkin.llm.pii_candidates import WEBSITE_CUE_WORDS, iban_remainder, passes_luhn

NUM_EXAMPLES = 5000
LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"

# In a template, each placeholder expands to a random character of its class, and `{n}` repeats the preceding character.
_CHARACTER_CLASSES = {
    "#": string.digits,
    "^": "23456789",
    "~": "0123456789abcdef",
    "!": string.ascii_uppercase + "234567",
    "&": string.ascii_uppercase,
    "?": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
# Each entry holds the PII kind (None for negatives), the cue words that may precede a value, and the value templates.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "|mail: |write to |contact |Kontakt: |correo ",
        "?{6} [at] ?{7} [dot] com|?{4}.?{6}(at)?{5}.org",
    ),
    (
        "email",
        "|e-mail |reach me: |courriel : ",
        "?{5} at ?{6} dot net|?{7}## @ ?{6}.de|?{3}é?{2}@?{4}ü?.fr",
    ),
    (
        "email",
        "||mail |write to |contact ",
        "?{3} at ?{7}.org|?{4}.?{5} at ?{6}.com|?{6}## at ?{5}.de|?{6} at ???.edu",
    ),
    (
        "ip",
        "|host |IP: |client ",
        "2001:db8:~{4}:~{4}:~{3}:~{4}:~{2}:~{4}|2a0#:~{4}:~{3}::~{4}|fe80::~{4}:~{4}",
    ),
    (
        "card",
        "|card |Visa |credit card: |Karte |tarjeta ",
        "4###.####.####.####|5###  ####  ####  ####",
    ),
    (
        "phone",
        "|call |Tel. |phone: |fax |Tél : |móvil ",
        "(^##) ^##-####|^##-^##-####|^##.^##.####|1-800-^##-####",
    ),
    (
        "phone",
        "|Telefon |mobile |appelez |teléfono: ",
        "0^ ## ## ## ##|0^# #{8}|0^##/#{7}|00^# ### #{6}|0^# #### ####",
    ),
    (
        "phone",
        "call |Tel. |phone: |mobile |teléfono: ",
        "^#{9}|^##-####|^## ### ###|^## ^## ####",
    ),
    (
        "account",
        "|IBAN |account: |Konto |cuenta ",
        "DE00 #### #### #### #### ##|FR00#{23}|GB00&{4}#{14}|ES00#{20}",
    ),
    (
        "national_id",
        "|SSN |social security number: ",
        "1##-^#-^###|4##-^#-^###|5##-^#-^###",
    ),
    ("national_id", "SSN |SSN: |social security no. |tax id ", "1#{8}|4## ## ####"),
    (
        "secret",
        "||key |export KEY=",
        "AKIA!{16}|AKIA&{16}|ghp_*{35}#|sk-*{31}#|xoxb-#{11}-*{24}|AIza*{34}#",
    ),
    (
        "secret",
        'token = "|api_key: |secret=|password=|Bearer |"token": "',
        "~{40}|~{32}|~{18}|*{23}#|*{39}#",
    ),
    (
        "secret",
        "password=|password: |pwd=|passwd = ",
        "*{10}#|&?{6}####|~{12}|?{5}_#?{3}#",
    ),
    (
        None,
        "|order |invoice no. |ref |SKU |tracking |Bestellung |pedido ",
        "#{8}|#{9}|#{10}|#{16}|###-#{7}|##-####-##",
    ),
    (
        None,
        "|ISBN |serial |item ",
        "978-#-####-####-#|####.####.####.####|&&## #### #### ####|&&#{14}|9##-00-####",
    ),
    (
        None,
        "|on |date: |since |pages ",
        "202#-0^-1#|1#.0^.19##|0^/2#/20##|19##-20##|202#-1#-2# 1#:##|###-###|1#:##:##",
    ),
    (
        None,
        "|total |price $|sum: |about ",
        "^ ### ###|^#.###.###|#.#{7}|#{6}.##|## ## ## ##|# # # # # # # #|1#{9}",
    ),
    (
        None,
        "|version |build |v",
        "#.##.####.###|^#.#.#{5}|###.3##.##.9##|?{5}@#.#.##|?{4}@2x.png|?{3}::~{3}",
    ),
    (
        None,
        "||see |contact ",
        "|".join(
            f"{word} at ?{{7}}.{tld}"
            for word in WEBSITE_CUE_WORDS
            for tld in ("org", "de")
        ),
    ),
    (
        None,
        "||see ",
        "?{5} at www.?{6}.com|?{3} at ?{4}.&?{3}|?{7} at ?{5}.&?{4}|?{6} at #.##|?{4} at 1#.3#",
    ),
    (
        None,
        "|commit |sha256: |checksum |md5=|uuid ",
        "~{40}|~{64}|~{32}|~{8}-~{4}-4~{3}-~{4}-~{12}",
    ),
    (
        None,
        "|see |file |path ",
        "?{6}-?{5}-?{4}-20##|?{4}/?{7}/?{5}#|&?{7}&?{8}##|?{6}_?{8}_v#|&{20}|&{20}",
    ),
    (
        None,
        "password: |token = |key: |secret=|key=",
        "<your-key>|xxxxxxxx|$&{9}|example|?{7}|?{8}.",
    ),
)
_CONTEXT_CHARS = 60


def generate_labelled_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ground-truth ``spans`` from at most that many documents."""
    passage = substring(
        text_or_empty(),
        pmod(F.hash("doc_id"), length(text_or_empty()) + 1),
        lit(2 * _CONTEXT_CHARS),
    )
    sample = bounded_sample(
        docs.select("doc_id", passage.alias("passage")), ["doc_id"], num_examples
    )
    passages = sorted(sample.toArrow()["passage"].to_pylist()) or [""]

    def generate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                example(passages[i % len(passages)], random.Random(i))
                for i in batch["id"].tolist()
            )

    return docs.sparkSession.range(num_examples, numPartitions=1).mapInPandas(
        generate_batches, LABELLED_SCHEMA
    )


def example(passage: str, rng: random.Random) -> dict:
    """Insert one synthetic value into the middle of a passage, after dropping words that may contain real PII."""
    kind, cues, templates = rng.choice(_EXAMPLE_TEMPLATES)
    words = [word for word in passage.split() if not re.search("[0-9@=]", word)]
    before = " ".join([*words[: len(words) // 2], rng.choice(cues.split("|"))])
    value = _with_check_digits(
        _fill_template(rng.choice(templates.split("|")), rng), kind
    )
    after = (
        ('"' if before.endswith('"') else rng.choice(["", "", ","]))
        + " "
        + " ".join(words[len(words) // 2 :])
    )
    spans = (
        [{"start": len(before), "end": len(before + value), "kind": kind}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    expanded = re.sub(
        r"(.)\{([0-9]+)\}", lambda match: match[1] * int(match[2]), template
    )
    return "".join(rng.choice(_CHARACTER_CLASSES.get(char, char)) for char in expanded)


def _with_check_digits(value: str, kind: str | None) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", value[:-1]) + digit)
        )
    if kind == "account":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
