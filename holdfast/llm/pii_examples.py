"""Synthetic labelled sentences for training the PII tagger.

All values are fake. The tagger uses only word shapes and cue words, so random letters stand in for
names and prose. Add labelled sentences from your own corpus to cover other formats.
"""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import SEED
from holdfast.llm.word_shapes import CUE_WORDS

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, «...» marks the span, {class} is a cue word, and these symbols get random values.
_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "^": lambda rng: rng.choice(string.ascii_uppercase),
    "~": lambda rng: _random_string(rng, string.ascii_lowercase, 1, 10),
    "¤": lambda rng: _random_string(rng, "0123456789abcdef", 8, 48),
    "¥": lambda rng: _random_string(
        rng, string.ascii_letters + 3 * string.digits + "_-", 8, 40
    ),
    "§": lambda rng: _random_string(
        rng, string.ascii_uppercase + string.digits, 16, 16
    ),
    "¬": lambda rng: _random_string(rng, string.ascii_uppercase, 1, 24),
    "¿": lambda rng: _random_string(rng, "!#$%&*", 1, 6),
}

_PII_TEMPLATES = {
    "name": [
        *["{title}. «^~»", "{title} «^~ ^~»", "{title}. «^~ ^~»", "{title}. «^. ^~»"],
        *["{name}: «^~ ^~»", "{name} is «^~ ^~»", "{name}: «^~ ^. ^~»"],
    ],
    "address": [
        *["«# ^~ {street}»", "«## ^~ {street}»", "«### ^~ {street}»"],
        *[
            "«#### ^~ ^~ {street}»",
            "«## {street} ^~»",
            "«{street} ^~ ##»",
            "«^~ {street} ##»",
        ],
    ],
    "phone_number": [
        *["(«###) ###-####»", "«###-###-####»", "«###.###.####»", "{phone} «###-####»"],
        *["{phone}: «### #### ####»", "{phone} «## ## ## ## ##»"],
        *["{phone} {link} «##### ######»", "«+# (###) ###-####»", "«+## ## #### ####»"],
    ],
    "card_number": [
        *["«################»", "«###############»"],
        *["«#### #### #### ####»", "«####-####-####-####»"],
    ],
    "national_id": [
        *["«###-##-####»", "{identity}: «###-##-####»"],
        *["{identity} {link} «^########»", "{identity} «########^»"],
    ],
    "bank_account": ["«^^####################»", "«^^## #### #### #### #### ##»"],
    "spelled_email": ["«~ at ~ dot {domain}»", "«~.~ [at] ~ [dot] {domain}»"],
    "secret": [
        *["{secret}=«¤»", '{secret} = "«¤»"', "{secret}: «¤»"],
        *["{secret}: «¥»", "{secret} is «¥»", "{secret}='«¥»'"],
        *["«{key}§»", "«{key}§§»", "«AKIA§»", "«AKIA^^^^^^^^^^^^^^^^»"],
    ],
}

# Negative examples: PII lookalikes, and values left to pattern checks that word shape cannot capture.
_NON_PII_TEMPLATES = [
    *[
        "Version #.#.",
        "version #.",
        "^~ ^~, ^~ #.#.",
        "^^^ ^~ ^~ ^~, ~ #.",
        "v#.##.#",
        "####",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##:##",
        "## ^~ ####",
        "^~ ##, ####",
        "(####)",
        "####-####",
    ],
    *[
        "$##.##",
        "#,###,###",
        "##%",
        "## ~",
        "### ^~",
        "# ^~ ^~",
        "^~ ##",
        "###-###",
        "## ## ##",
    ],
    *["###.##.#.###", "##.###.##.##", "#########"],
    *["###-#-##-######-#", "~.##@~#.~.~", "~@~", "~://~.~/~", "¤", "~=#"],
    *[
        "{secret} ~",
        "{secret} is ~",
        "{name} ~",
        "{name} is ~",
        "{street} ~",
        "^~ {street}",
    ],
    *[
        "{phone} ~",
        "{title} ~",
        "at ~ ~",
        "~ at ^~",
        "dot ~",
        "{link} ^~ ^~",
        "{link} ##",
        "^^#",
    ],
]

# PII often appears in lists, so some sentences get one of these next to the labelled value.
_ADJACENT_TEMPLATES = [
    *[(None, "###.##.#.###"), (None, "#.###.###.##"), (None, "~.##@~#.~.~")],
    *[("card_number", "«################»"), ("phone_number", "«+# (###) ###-####»")],
]
_ADJACENT_PROBABILITY = 0.25

_PASSAGE_WORDS = 24
_PROSE_STYLES = [
    ["~"] * 9
    + ["~,", "~. ^~", "~.\n^~", "^~.", "^.", "^", "{link}", "at", "the", "and.", "of"],
    ["~"] * 6 + ["^~ ^~", "^~,", "(~)", '"~"', "~-~", "~'~", "~!", "~?"],
    ["^~", "^~", "^~.", "~"],
    ["¬", "¬", "¬,", "¬.", "¬!!!"],
    ["~", "¿", "~¿", "¿ ~"],
]


def generate_synthetic_examples(
    spark: SparkSession, repeats: int = 12, seed: int = SEED
) -> DataFrame:
    """Return ``text`` and ``spans``, embedding each template in random prose ``repeats`` times."""
    return spark.createDataFrame(generate_synthetic_rows(repeats, seed), EXAMPLE_SCHEMA)


def generate_synthetic_rows(
    repeats: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate the rows for ``generate_synthetic_examples``."""
    rng, rows = random.Random(seed), []
    pii_templates = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    for kind, template in (
        pii_templates + [(None, template) for template in _NON_PII_TEMPLATES]
    ) * repeats:
        [style] = rng.choices(_PROSE_STYLES, [6, 2, 1, 1, 1])
        prefix, suffix = (
            rng.choices(style, k=rng.choice([0, 1, 2, 3, 5, 11])) for _ in range(2)
        )
        # A name span extends over capitalised words, so it needs an explicit terminator.
        terminator = rng.choice(
            [" ~", ",", "."] if kind == "name" else ["", "", ",", "."]
        )
        values = [(kind, template + terminator)]
        if kind and rng.random() < _ADJACENT_PROBABILITY:
            values.insert(rng.randint(0, 1), rng.choice(_ADJACENT_TEMPLATES))
        kinds, templates = zip(*values)
        rows.append(
            _parse_span_markers(
                _fill_template(" ".join([*prefix, *templates, *suffix]), rng),
                filter(None, kinds),
            )
        )
    # Long passages without PII train the tagger not to overextend spans.
    for style in _PROSE_STYLES * repeats:
        passage = _fill_template(" ".join(rng.choices(style, k=_PASSAGE_WORDS)), rng)
        repeated_words = [
            word for word in passage.split()[:3] for _ in range(_PASSAGE_WORDS // 3)
        ]
        rows += [(passage, []), (" ".join(repeated_words), [])]
    return rows


def _parse_span_markers(
    marked_text: str, kinds: Iterable[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    spans = [
        (kind, match.start() - 2 * idx, match.end() - 2 * idx - 2)
        for idx, (kind, match) in enumerate(
            zip(kinds, re.finditer("«.*?»", marked_text))
        )
    ]
    return re.sub("[«»]", "", marked_text), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return rng.choice([str.lower, str.title])(
                rng.choice(CUE_WORDS[match[1]].split())
            )
        return _PLACEHOLDER_GENERATORS[match[0]](rng)

    return re.sub(
        rf"\{{(\w+)}}|[{''.join(_PLACEHOLDER_GENERATORS)}]", fill_placeholder, template
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
