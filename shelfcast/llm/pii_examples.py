"""Synthetic training data for the PII tagger, for users without annotated texts.

The tagger uses word shapes, cues and repeated mentions, but never the words themselves. Sentence
templates filled with random letters therefore train it as well as real names would, and no real
personal data is needed. All names, numbers and addresses here are synthetic.
"""

from random import Random
from string import Formatter, ascii_lowercase

from shelfcast.llm.pii_graph import CUES
from shelfcast.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

_NON_PII_TEMPLATES = (
    "{Word} {words}.",
    "{Word} {words}, {words}.",
    "{Word}.",
    "{Common} {words} {common} {words}.",
    "{Common} {words}.",
    "{Place} {words}.",
    "{Word} {words} {Place} {words}.",
    "{Word} {Place} {Word}, {words} {Word}-{Word}.",
    "{Word} {words} {year} {words} {small}.",
    "{Word} {WORD} {WORD}-{WORD} {small}.{small}.",
    "{WORD}!! {WORD}!! {COMMON} {WORD} {Initial} {COMMON}.",
    "{Word}: {Word} {words} ({year}) {code} {words}.",
    "{Word} {year}-{small}-{small} {words} {amount}.",
    "{Word} {any_cue} {common} {words}.",
    "{Word} {words} {noun_cue}. {Word} {words}.",
    "{Word} {handle_cue} {common} {words}.",
    "{Word} {filler_cue} {Place} {words} {filler_cue} {year}.",
    "{Word} {number_cue} {small} {words}.",
    "{Word} {words} {amount} {words}, {amount}.",
    "{Word} {code} {words} {code}.",
    "{Word}, {Place}, {Word}, {Place}, {words}.",
    '{Word} {words} = "{code}" {words}={code}.',
    "{Word} {words} {noun_cue}.\n{Common} {words}.",
)
_NAME_TEMPLATES = (
    "{Word} {words} {name} {words}.",
    "{first} {words}.",
    "{Word} {last}, {words}.",
)
# For each kind of PII: templates that introduce the value, and templates that mention it without a cue.
_PII_TEMPLATES = (
    (
        (
            "{greeting_cue} {name},",
            "{title_cue}. {name} {words}.",
            "{closing_cue},\n{name}\n",
        ),
        _NAME_TEMPLATES,
    ),
    (
        ("{person_cue}: {name}\n", "{Word} {person_cue} {filler_cue} {name}."),
        _NAME_TEMPLATES,
    ),
    (("{Word} {words} {mailbox}@example.com {words}.",), _NAME_TEMPLATES),
    (
        ("{Word} {title_cue} {last} {words}.", "{Word} {words} {title_cue}. {last}."),
        ("{last} {words}.", "{Word} {words} {last}.", "{Word} {LAST} {words}."),
    ),
    (
        ("{greeting_cue} {first}, {words}.", "{closing_cue}, {first}\n"),
        ("{first} {words}.", "{Word} {words} {first} {words}."),
    ),
    (
        ("{number_cue}: {number}\n", "{Word} {number_cue} {filler_cue} {number}."),
        ("{Word} {words} {number} {words}.", "{Word} {words} {number}."),
    ),
    (("{Word} {words} +1 {dialled} {words}.",), ("{Word} {words} {dialled} {words}.",)),
    (
        (
            "{handle_cue}: {handle}\n",
            "{Word} {words} @{handle} {words}.",
            "{handle_cue}={handle} ",
        ),
        ("{Word} {words} {handle} {words}.", "{Word} {handle}."),
    ),
    (
        ("{Word} {common}.{small}@example.org {words} {common}.",),
        ("{Common} {words}.",),
    ),
)
_NUMBER_FORMATS = (
    *(
        "###-###-####",
        "(###) ###-####",
        "(###) ### ####",
        "### ### ####",
        "###.###.####",
    ),
    *("###-##-####", "#### ######", "#########"),
)
_SLOT_LABELS = {
    **dict.fromkeys(("name", "first", "last", "LAST", "mailbox"), "name"),
    **dict.fromkeys(("number", "dialled"), "number"),
    "handle": "handle",
}


def generate_examples(count: int = 800, seed: int = 0) -> list[Example]:
    """Generate short texts annotated with `name`, `number` and `handle` spans."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    intro_templates, mention_templates = rng.choice(_PII_TEMPLATES)
    sentences = rng.choices(_NON_PII_TEMPLATES, k=rng.randint(2, 8))
    sentences += rng.choices(mention_templates, k=rng.choice((0, 0, 1, 1, 2, 3, 5, 12)))
    # Without an introduction, the same mentions are not PII. Only skip edges distinguish the two cases.
    is_introduced = rng.random() < 0.6
    if is_introduced:
        sentences.append(rng.choice(intro_templates))
    rng.shuffle(sentences)

    text = ""
    spans = []
    shared_slots = _generate_shared_slots(rng)
    template = "".join(sentence + rng.choice("  \n") for sentence in sentences)
    for literal, slot, _, _ in Formatter().parse(template):
        value = (
            ""
            if slot is None
            else shared_slots.get(slot) or _generate_slot_value(slot, rng)
        )
        text += literal + value
        if is_introduced and slot in _SLOT_LABELS:
            spans.append(Span(_SLOT_LABELS[slot], len(text) - len(value), len(text)))
    return text, spans


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))


def _random_number(number_format: str, rng: Random) -> str:
    return "".join(
        str(rng.randrange(10)) if char == "#" else char for char in number_format
    )


def _generate_shared_slots(rng: Random) -> dict[str, str]:
    """Generate the slot values that are reused throughout one example."""
    first = _random_word(rng)
    last = _random_word(rng)
    common = _random_word(rng)
    if rng.random() < 0.15:
        last = f"{last}-{_random_word(rng)}"
    return {
        "first": first.title(),
        "last": last.title(),
        "LAST": last.upper(),
        "name": f"{first} {last}".title(),
        "mailbox": f"{first}.{last}",
        "number": _random_number(rng.choice(_NUMBER_FORMATS), rng),
        "dialled": _random_number(rng.choice(_NUMBER_FORMATS), rng),
        "handle": _random_word(rng)
        + _random_number(rng.choice(("", "##", "_##")), rng),
        "common": common,
        "Common": common.title(),
        "COMMON": common.upper(),
        "Place": _random_word(rng).title(),
        "year": _random_number("19##", rng),
        "code": _random_word(rng) + _random_number("#", rng),
    }


def _generate_slot_value(slot: str, rng: Random) -> str:
    if slot.endswith("_cue"):
        groups = {
            "any_cue": list(CUES),
            "noun_cue": ["greeting", "person", "number", "handle"],
        }
        group = rng.choice(groups.get(slot, [slot.removesuffix("_cue")]))
        return rng.choice(CUES[group].split())
    if slot == "words":
        return " ".join(_random_word(rng) for _ in range(rng.randint(1, 3)))
    if slot in ("small", "amount"):
        return str(rng.randrange(100 if slot == "small" else 10**12))
    word = _random_word(rng)
    return {"Word": word.title(), "WORD": word.upper(), "Initial": word[0].upper()}[
        slot
    ]
