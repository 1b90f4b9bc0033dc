"""Generate a small labelled dataset for bootstrapping a PII tagger. All values are synthetic."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from clickstar.sources.literals import literal_rows

COLUMNS = {
    "text": "string",
    "spans": "array<struct<kind: string, start: int, end: int>>",
}

# In a template, each wildcard expands to a random character from its set. `~` is a random word,
# `^` a capitalised word, and `§` a month. Braces mark where the labelled value is inserted.
_WILDCARDS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "$": string.ascii_letters + string.digits,
    "¤": string.ascii_uppercase,
}
_MONTHS = "January March May July October December".split()

# Maps each PII kind to (standalone value templates, value templates that need context, contexts).
_PII_TEMPLATES = {
    "name": (
        (),
        ("^ ^", "^ ^", "^", "^ ¤. ^", "^ ^-^"),
        (
            "Mr. {}",
            "Dr {}",
            "Ms. {}",
            "Dear {},",
            "name is {}",
            "Name: {}",
            "Regards, {}",
        ),
    ),
    "address": (
        ("## ^ Street", "### ^ Avenue", "# ^ Road", "#### ^ ^ Drive", "###¤ ^ Lane"),
        (),
        ("lives at {}", "to {},"),
    ),
    "email": (
        (
            "~.~@~.com",
            "~.##@~#.~.org",
            "~@~.net",
            "^.^@~.com",
            "~ [at] ~ [dot] com",
            "~ (at) ~.eu",
        ),
        (),
        ("contact {}", "<{}>", "at {}"),
    ),
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "+# (###) ###-####",
            "###.###.####",
            "+## ## ### ####",
        ),
        ("#### ### ####", "###-####", "##########", "## ## ## ## ##"),
        ("call {}", "Tel: {}", "phone is {}"),
    ),
    "ip": (
        ("%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%", "2001:db8:%%%%::%%%%:%%%"),
        (),
        ("from {}",),
    ),
    "id_number": (
        ("###-##-####",),
        ("¤########", "#########"),
        ("SSN {}", "passport no. {}"),
    ),
    "account": (
        ("#" * 16, "####-####-####-####", "¤¤" + "#" * 20, "¤¤##¤¤¤¤" + "#" * 14),
        ("#" * 10, "#### #### #### ####"),
        ("IBAN {}", "account no. {}", "card: {}"),
    ),
    "birth_date": (
        (),
        ("19##-0#-1#", "1#/0#/19##", "1# § 19##", "§ #, 19##"),
        ("born on {}", "DOB: {}", "date of birth {}"),
    ),
    "secret": (
        ("¤¤¤¤#" + "&" * 15, "~_" + "$" * 36),
        ("%" * 40, "%" * 32, "&" * 40, "$" * 28, "~#$$$#"),
        ('token = "{}"', "password: {}", "Bearer {}", "api_key = '{}'", "secret {}"),
    ),
}
# Hard negatives: values that resemble PII but do not identify anyone.
_NON_PII_TEMPLATES = (
    "^ ^",
    "^ ^ ^,",
    "¤¤¤ ^ ^ ^, version #.",
    "¤¤ ¤¤-¤¤ #.#.",
    "Version #.#.##",
    "page ###",
    "in 19##",
    "on 20##-0#-1#",
    "on 1# § 20##",
    "§ #, 20##",
    "1#/0#/20##",
    "## ~",
    "### ~ ~",
    "# ^",
    "#,###.##",
    "1#:##",
    "19##-20##",
    "ISBN ###-#-##-######-#",
    "order ##########",
    "¤¤¤-#.#",
    "commit " + "%" * 40,
    "md5: " + "%" * 32,
    "https://www.~.org/~/####",
    "the name of ~",
    "at ~",
    "the key to ~",
    "token of ~",
    "call ~",
    "down the road",
    "born in ^",
    "~ = ~",
    '"~ ~"',
    "(~)",
    "~ | ~ |",
    "~-~",
    "^-^-^: ¤¤¤",
    "(c) 20## ^",
    "may ~",
    "the dot",
    "account of ~",
    "~#",
)


def create_synthetic_table(
    spark: SparkSession, size: int = 1_500, seed: int = 0
) -> DataFrame:
    """Return the output of `generate_synthetic_examples` as a DataFrame.

    Extend it with labelled rows from your own corpus.
    """
    return literal_rows(spark, generate_synthetic_examples(size, seed), COLUMNS)


def generate_synthetic_examples(size: int, seed: int) -> list[tuple[str, list[dict]]]:
    """Generate (text, spans) pairs: lines of filler text, most of which contain labelled PII."""
    rng = random.Random(seed)
    return [_generate_line(rng) for _ in range(size)]


def _generate_line(rng: random.Random) -> tuple[str, list[dict]]:
    # Web text can be all caps or contain stray symbols, and its PII must still be detected.
    noise = rng.choice("!*#$%&") * 2 if rng.random() < 0.15 else ""
    text, spans = _generate_filler(rng, noise), []
    for kind in rng.choices(list(_PII_TEMPLATES), k=rng.choice((0, 1, 1, 2))):
        standalone, contextual, contexts = _PII_TEMPLATES[kind]
        template = rng.choice(standalone + contextual)
        context = (
            rng.choice(contexts)
            if template in contextual or rng.random() < 0.3
            else "{}"
        )
        prefix, suffix = context.split("{}")
        value = _fill_template(template, rng)
        start = len(text) + len(prefix)
        spans.append({"kind": kind, "start": start, "end": start + len(value)})
        ending = suffix or rng.choice(("", "", ",", "."))
        next_word = _fill_template("^" if ending == "." else "~", rng)
        text += f"{prefix}{value}{ending}{noise} "
        if rng.random() < 0.85:
            text += f"{next_word}{noise} {_generate_filler(rng, noise)}"
    use_uppercase = rng.random() < 0.1 and all(span["kind"] != "name" for span in spans)
    return text.upper() if use_uppercase else text, spans


def _generate_filler(rng: random.Random, noise: str) -> str:
    templates = rng.choices(
        ("~", "~,", "~. ^", "^", "^."), (12, 2, 2, 1, 1), k=rng.randrange(6)
    )
    if rng.random() < 0.04:
        # Add a headline so the model does not mistake long runs of capitalised words for addresses.
        templates += ["^"] * rng.randint(4, 40)
    if rng.random() < 0.5:
        templates.insert(
            rng.randrange(len(templates) + 1), rng.choice(_NON_PII_TEMPLATES)
        )
    return "".join(f"{_fill_template(template, rng)}{noise} " for template in templates)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "~^":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return word.title() if symbol == "^" else word
        return rng.choice(_MONTHS if symbol == "§" else _WILDCARDS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))
