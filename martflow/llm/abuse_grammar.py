"""Abuse detection grammar: a lexicon and five composed weighted transducers.

The lexicon maps each token to its candidate symbols. Each accepting path selects one insult or
threat in the clause, and its weight is the severity in context: a bare insult scores 1, a targeted
one scores higher, and a negated or reported one scores much lower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from martflow.llm.transducers import Arc, Readings, Transducer

# Seed terms in English, German, French and Spanish. Labeled data adds insults and reweights these.
INSULTS = """
    asshole bastard bitch clown cretin degenerate disgusting dumb dumbass fool idiot idiotic idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
    abschaum arschloch dummkopf missgeburt trottel versager vollidiot
    abruti connard connasse crétin imbécile minable ordure salaud salope
    basura cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
""".split()

# Terms for the remaining token roles, in the same four languages.
ROLE_WORDS = {
    "harm": """kill murder stab shoot strangle hurt lynch torture töten umbringen erschießen
        tuer égorger étrangler matar apuñalar estrangular""",
    "intent": "will shall gonna going should must i'll we'll werde werden vais allons voy vamos",
    "target": """you your you're yourself he him she her they them du dich dir ihr euch
        tu te toi vous eres tú usted ustedes""",
    "intensifier": """absolute complete damn fucking such total utter verdammter sale espèce
        maldito puto""",
    "negation": """not no never nobody isn't aren't wasn't don't doesn't won't wouldn't
        nicht kein keine nie niemals pas jamais nunca jamás""",
    "report": """said says called calls wrote claimed quoted shouted told sagte nannte schrieb
        dit traité écrit dijo llamó escribió""",
    "quote": '" “ ” „ « »',
    "turn": ", but however aber sondern mais pero sino",
}
_ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}
_SYMBOLS = ("word", "insult", *ROLE_WORDS, "abuse", "threat")
_ATTACKS = ("insult", "harm")

CLAUSE_END = r"[.!?;\n]+"
MIN_STEM, MAX_STEM = 3, 8
_TOKEN = re.compile(r"[^\W\d_]+(?:'(?:t|ll|re)\b)?|[\"“”„«»,]")

# Number of tokens for which a negation, intent or target stays in scope.
_CONTEXT_WINDOW = 4
_NEGATED, _REPORTED = 0.1, 0.2
_INTENSIFIED, _AIMED = 1.25, 2.0
_INTENDED_HARM, _OTHER_HARM = 1.5, 0.5


@dataclass(frozen=True)
class Lexicon:
    """Insult confidence scores, from 0 to 1, for whole words and for stems matched as prefixes."""

    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    @property
    def trigger_pattern(self) -> str:
        """Prefilter regex that finds a match in every clause the grammar can accept."""
        return "|".join(
            map(re.escape, [*self.words, *self.stems, *ROLE_WORDS["harm"].split()])
        )

    def read(self, clause: str) -> list[Readings]:
        """Tokenize a lowercase clause and return each token's candidate (symbol, weight) pairs."""
        return [
            self._readings(token) for token in _TOKEN.findall(clause.replace("’", "'"))
        ]

    def _readings(self, token: str) -> Readings:
        role = _ROLES.get(token, "word")
        readings = (("word", 1.0), (role, 1.0)) if role == "harm" else ((role, 1.0),)
        weight = self.words.get(token, 0)
        for length in range(MIN_STEM, min(len(token), MAX_STEM + 1)):
            weight = max(weight, self.stems.get(token[:length], 0))
        return (*readings, ("insult", weight)) if weight else readings


def build_clause_grammar() -> Transducer:
    """Compose the negation, reported speech, insult, threat and target transducers, in order."""
    transducers = (
        Transducer.from_rule(_SYMBOLS, 0, _negation_arcs),
        Transducer.from_rule(_SYMBOLS, "own", _reported_speech_arcs),
        Transducer.from_rule(_SYMBOLS, False, _insult_arcs),
        Transducer.from_rule(_SYMBOLS, 0, _threat_arcs),
        Transducer.from_rule(_SYMBOLS, ("none", 0), _target_arcs, _final_weight),
    )
    return reduce(Transducer.compose, transducers)


def _negation_arcs(window: int, symbol: str) -> Iterator[Arc]:
    """Downweight an attack shortly after a negation. A comma or contrast word ends the scope."""
    weight = _NEGATED if window and symbol in _ATTACKS else 1.0
    yield symbol, weight, (
        0 if symbol == "turn" else _advance_window(window, symbol == "negation")
    )


def _reported_speech_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Downweight an attack inside quotes or after a reporting verb."""
    weight = _REPORTED if state != "own" and symbol in _ATTACKS else 1.0
    if symbol == "quote":
        state = "own" if state == "quoted" else "quoted"
    elif state != "quoted":
        state = {"report": "reported", "turn": "own"}.get(symbol, state)
    yield symbol, weight, state


def _insult_arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
    """Tag an insult as abuse, with a higher weight directly after an intensifier."""
    if symbol == "insult":
        yield "abuse", _INTENSIFIED if intensified else 1.0, False
    else:
        yield symbol, 1.0, symbol == "intensifier"


def _threat_arcs(window: int, symbol: str) -> Iterator[Arc]:
    """Tag a harm verb as a threat, with a higher weight shortly after an intent word."""
    if symbol == "harm":
        yield "threat", _INTENDED_HARM if window else _OTHER_HARM, 0
    else:
        yield symbol, 1.0, _advance_window(window, symbol == "intent")


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Accept one attack and boost its weight if a target occurs shortly before or after it."""
    attack, window = state
    if symbol in ("abuse", "threat"):
        if attack == "none":
            yield (
                (symbol, _AIMED, ("aimed", 0))
                if window
                else (symbol, 1.0, (symbol, _CONTEXT_WINDOW))
            )
    elif attack != "none" and symbol == "target" and window:
        yield symbol, _AIMED, ("aimed", 0)
    else:
        yield symbol, 1.0, (
            attack,
            _advance_window(window, attack == "none" and symbol == "target"),
        )


def _final_weight(state: tuple[str, int]) -> float:
    """Return 1 for abuse or a targeted attack, otherwise 0. Threats require a target."""
    return float(state[0] in ("abuse", "aimed"))


def _advance_window(window: int, reset: bool) -> int:
    return _CONTEXT_WINDOW if reset else max(window - 1, 0)
