"""Synthetic training data for the PII tagger, for use until a team has its own labelled data.

Templates are filled with random letters and digits and embedded among random words. This is sufficient because the
tagger's only features are word shapes and cue words.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from termwatch.llm.execution import literal_table
from termwatch.llm.word_shapes import CUE_WORDS

# Template syntax: # is a digit, {name} is a placeholder or cue word group, and {Name} capitalises it. A few groups
# are also ordinary words unless capitalised. The labelled span is delimited by « and ».
_CASE_SENSITIVE_CUES = ("title_or_word", "street_or_word", "is")
_PII_TEMPLATES = {
    "address": (
        "«# {Word} {street}»",
        "«## {Word} {street}»",
        "«### {Word} {Word} {street}»",
        "at «#### {Word} {street}»",
        "at «## {Word} {Street_or_word}»",
        "at «### {Word} {Word} {Street_or_word}»",
        "«#### {Word} {Street_or_word}»",
    ),
    "birthdate": (
        "{birth} on «## {month} ####»",
        "{birth} «{month} #, ####»",
        "{birth} on «{month} ##, ####»",
        "{birth} «# {month} ####»",
        "{birth}: «##/##/####»",
        "{birth}: «####-##-##»",
        "{birth} on «##.##.####»",
    ),
    "mailbox": (
        "«{word} at {word} dot {word}»",
        "«{word} [at] {word} [dot] {word}»",
        "«{word}(at){word}.{word}»",
        "«{word}[at]{word}.{word}»",
    ),
    "name": (
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word}»",
        "{title} «{Word}»",
        "{name} is «{Word} {Word}»",
        "{name}: «{Word} {Word}»",
        "{Title_or_word} «{Word} {Word}»",
        "{approach} «{Word} {Word}»",
        "{approach} «{Word} {Word}»",
        "{approach}: «{Word} {Word}»",
        "{approach}, «{Word} {Word}»",
    ),
    "secret": (
        '{secret} = "«{key}»"',
        "{secret} = '«{key}»'",
        '"{secret}": "«{key}»"',
        "{word}_{secret}=«{key}»",
        '{word}_{secret}="«{key}»"',
        "{secret}: «{key}»",
        "{secret} «{key}»",
        "{password}: «{chosen}»",
        "{password}: «{chosen}!»",
        "{password}=«{chosen}»",
        "{password}=«{key}»",
        '{password} = "«{chosen}»"',
        "{password} is «{word}##»",
    ),
    "ssn": (
        "«###-##-####»",
        "{ssn}: «###-##-####»",
        "{ssn} number «### ## ####»",
        "{ssn} «#########»",
    ),
    "telephone": (
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "{call} «###-####»",
        "{call}: «### #### ####»",
        "{call} «##########»",
    ),
}
# Text that resembles the PII templates but either is not PII or is handled by the validated patterns.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    *(
        "#.#",
        "#.##.#",
        "$##.##",
        "##%",
        "#,###,###",
        "###.###.##.###",
        "##.#.###.##",
        "####-####",
        "pp. ###-###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "on ## {month} ####",
        "{month} ##, ####",
        "##:##",
        "{Word} #.#",
        "## {Word} {Word}",
    ),
    *(
        "{word}.##@{word}#.{word}.{word}",
        "{word}@{word}.{word}",
        "{word} {key}",
        '{word} = "{word}"',
        "{Word} {Word}",
    ),
    *(
        "at {word}",
        "at {word} {word}",
        "at {word} at",
        "at {Word}",
        "{secret} = {word}",
    ),
    *(
        "{title_or_word} {Word} {Word}",
        "{title_or_word} {Word}",
        "is {Word} {Word}",
        "{password} is {word}",
        "{word}#",
    ),
    *(
        "# {Word} {Street_or_word}",
        "## {Word} {Street_or_word}",
        "# {word} {street_or_word}",
        "{Word} {Street}",
    ),
    *(f"{{{group}}} {{word}}" for group in CUE_WORDS),
)
# Tokens that form long runs in headlines, tables and keyword lists. Without training on them, the tagger flags them.
_FILLER_TEMPLATES = (
    "{word}",
    "{Word}",
    "{Word}",
    "{Word}.",
    "{Word},",
    "{word},",
    "{word}.",
    "at",
    "##",
    "###",
    "####",
    "{word}#",
)


def generate_training_examples(
    spark: SparkSession, rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` with labelled PII `spans`, in the schema expected by `train_tagger`."""
    rng = Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return literal_table(spark, (_generate_example(rng) for _ in range(rows)), schema)


def _generate_example(rng: Random) -> dict:
    """Generate a line of random words, hard negatives and PII. Some lines are uppercased or get punctuation noise."""
    noise = (
        rng.choice(string.punctuation + "•中") * rng.randint(1, 3)
        if rng.random() < 0.15
        else ""
    )
    separator = rng.choice(("", " ")) + noise + " " if noise else " "
    text, spans = "", []
    for _ in range(rng.randint(1, 16)):
        draw = rng.random()
        if draw < 0.1:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, entity, suffix = re.split(
                "[«»]", _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + entity),
                }
            )
            text += prefix + entity + suffix
        elif draw < 0.25:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        elif draw < 0.27:
            text += _fill_template(
                separator.join([rng.choice(_FILLER_TEMPLATES)] * rng.randint(3, 40)),
                rng,
            )
        else:
            text += _fill_template(
                "{Word}" if not text or text.endswith("." + separator) else "{word}",
                rng,
            )
        text += rng.choices(("", ",", ".", "!"), (24, 3, 3, 1))[0] + separator
    return {"text": text.upper() if rng.random() < 0.05 else text, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(string.digits)
        if match[1].lower() in CUE_WORDS:
            cue = rng.choice(CUE_WORDS[match[1].lower()].split())
            should_capitalise = match[1][0].isupper() or (
                match[1] not in _CASE_SENSITIVE_CUES and rng.random() < 0.5
            )
            return cue.capitalize() if should_capitalise else cue
        if match[1] == "chosen":
            return _fill_template(
                rng.choice(
                    (
                        "{word}#",
                        "{Word}####",
                        "{word}#{word}",
                        "{word}{word}",
                        "{word}_##",
                    )
                ),
                rng,
            )
        if match[1] == "key":
            return "".join(
                rng.choices(string.hexdigits, k=rng.choice((12, 16, 24, 32, 40)))
            )
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        if rng.random() < 0.1:
            return "".join(rng.choice((letter, letter.upper())) for letter in word)
        return word.capitalize() if match[1] == "Word" else word

    return re.sub(r"#|\{(\w+)\}", replace_placeholder, template)
