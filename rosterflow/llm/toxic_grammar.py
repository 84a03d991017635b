"""A grammar for toxic clauses, composed of five weighted transducers over word roles.

The first two rewrite one insulting or violent word as the clause head. The other three weight that
head by its context: whom it targets, and whether it is negated or in reported speech.
"""

from collections.abc import Iterator
from functools import reduce

from rosterflow.llm.transducers import Arc, Transducer, build, compose

OTHER = "other"
INSULT = "insult"
SLIGHT = "slight"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
TARGET_IS = "target is"
OBJECT = "object"
SPEAKER = "speaker"
COPULA = "copula"
ARTICLE = "article"
FILLER = "filler"
JOINT = "joint"
NEGATION = "negation"
BELIEF = "belief"
REPORT = "report"
QUOTE = "quote"
UNQUOTE = "unquote"
PAUSE = "pause"

# Cue words by role in English, Spanish, French and German, without apostrophes. An insult refers
# to a person, whereas a slight can also describe things. An object can precede its verb.
CUES = {
    INSULT: """idiot idiots moron morons imbecile loser losers jerk bastard asshole scum
        idiota imbécil imbécile crétin connard dummkopf trottel arschloch""",
    SLIGHT: "stupid dumb useless ugly estúpido estúpida stupide dumm",
    VIOLENCE: """kill murder hurt stab shoot strangle punch
        matar mataré golpear tuer frapper töten umbringen erschießen""",
    INTENT: "will ill shall gonna going should want voy vamos vais allons werde werden",
    TARGET: """you your yourself yourselves he him she her they them
        tú ti usted ustedes tu toi""",
    TARGET_IS: "youre hes shes theyre eres sois êtes bist seid",
    OBJECT: "te vous dich dir euch",
    SPEAKER: "i im ive we yo je nous ich wir",
    COPULA: "are is was were be being look looks sound sounds es",
    ARTICLE: "a an the un una une ein eine",
    FILLER: """all both each every one last single of to such so very really just already too
        little old complete total utter absolute damn fucking todos muy tan tous très alle""",
    JOINT: """and or but because if then when that this these those it my our for about with in on
        at from y pero para por et mais pour ce und aber für""",
    NEGATION: """not no never nobody isnt arent wasnt dont doesnt didnt wont wouldnt
        nunca jamás pas jamais nicht kein keine nie niemals""",
    BELIEF: "think believe mean say saying creo pense crois glaube",
    REPORT: """said says wrote writes claimed claims called told shouted quoted according
        dijo escribió llamó dit écrit traité sagte schrieb nannte""",
    QUOTE: "“",
    UNQUOTE: "”",
    PAUSE: ", .",
}
ROLES = (OTHER, *CUES)

_ABUSE = "abuse"
_SCORN = "scorn"
_THREAT = "threat"
_HEADS = (_ABUSE, _SCORN, _THREAT)

# Number of following words that an intent cue applies to.
_MAX_CUE_DISTANCE = 4

# Scope of a negation and of each type of target mention, measured in words without a role.
_NEGATION_WINDOW = 3
_ADDRESSED = "addressed"
_DESCRIBED = "described"
_ACTED_ON = "acted on"
_TARGET_WINDOWS = {_ADDRESSED: 1, _DESCRIBED: 2, _ACTED_ON: 2}

# Multipliers that discount a clause's weight in each case.
_UNTARGETED_WEIGHTS = {_ABUSE: 0.5, _SCORN: 0.15, _THREAT: 0.0}
_NO_INTENT_THREAT_WEIGHT = 0.6
_NEGATION_WEIGHT = 0.15
_REPORTED_SPEECH_WEIGHT = 0.25


def insult_transducer() -> Transducer:
    """Build a transducer that optionally rewrites an insult or a slight as a head."""

    def transition(state: int, symbol: str) -> Iterator[Arc]:
        yield Arc(state, symbol)
        if symbol in (INSULT, SLIGHT):
            yield Arc(state, _ABUSE if symbol == INSULT else _SCORN)

    return build(ROLES, 0, transition)


def threat_transducer() -> Transducer:
    """Build a transducer that optionally rewrites a violent verb as a head.

    The head gets full weight only if it closely follows an intent cue.
    """

    def transition(intent_window: int, symbol: str) -> Iterator[Arc]:
        yield Arc(
            _MAX_CUE_DISTANCE if symbol == INTENT else max(intent_window - 1, 0), symbol
        )
        if symbol == VIOLENCE:
            yield Arc(0, _THREAT, 1.0 if intent_window else _NO_INTENT_THREAT_WEIGHT)

    return build(ROLES + _HEADS, 0, transition)


def _next_target_state(
    mention: str | None, distance: int, symbol: str
) -> tuple[str | None, int]:
    """Return the target mention type after `symbol` and its distance in words without a role."""
    if symbol == TARGET_IS or (mention, symbol) in (
        (COPULA, TARGET),
        (_ADDRESSED, COPULA),
    ):
        return _DESCRIBED, 0
    if symbol in (TARGET, OBJECT):
        return _ADDRESSED if symbol == TARGET else _ACTED_ON, 0
    if mention not in _TARGET_WINDOWS:
        return COPULA if symbol == COPULA else None, 0
    if symbol in (FILLER, NEGATION, INTENT, INSULT, SLIGHT, COPULA, QUOTE, UNQUOTE):
        return mention, distance
    if not distance and (
        symbol == PAUSE or (symbol == ARTICLE and mention != _ADDRESSED)
    ):
        return mention, 0
    if symbol == OTHER and distance < _TARGET_WINDOWS[mention]:
        return mention, distance + 1
    return None, 0


def target_transducer() -> Transducer:
    """Build a transducer that accepts exactly one head, at full weight only if it has a target.

    Abuse gets its target from direct address or a copula, and a threat from its object. A slight
    that is separated from the target and followed by a noun is treated as modifying that noun.
    """

    def transition(state: tuple, symbol: str) -> Iterator[Arc]:
        phase, *context = state
        if phase == "before" and symbol not in _HEADS:
            yield Arc((phase, *_next_target_state(*context, symbol)), symbol)
        elif phase == "before":
            mention, distance = context
            if mention not in _TARGET_WINDOWS or (mention == _ACTED_ON) != (
                symbol == _THREAT
            ):
                yield Arc(("seeking", symbol), symbol)
            else:
                yield Arc(
                    ("doubtful" if distance and symbol == _SCORN else "aimed", symbol),
                    symbol,
                )
        elif symbol not in _HEADS:
            if phase == "doubtful":
                phase = "unaimed" if symbol == OTHER else "aimed"
            elif phase == "seeking" and symbol in (TARGET, OBJECT):
                phase = "aimed"
            elif phase == "seeking" and not (
                context == [_THREAT] and symbol in (FILLER, ARTICLE)
            ):
                phase = "unaimed"
            yield Arc((phase, *context), symbol)

    def final_weight(state: tuple) -> float:
        if state[0] == "before":
            return 0.0
        return (
            1.0 if state[0] in ("aimed", "doubtful") else _UNTARGETED_WEIGHTS[state[1]]
        )

    return build(ROLES + _HEADS, ("before", None, 0), transition, final_weight)


def negation_transducer() -> Transducer:
    """Build a transducer that discounts a head within the scope of a negation.

    The scope ends at a comma or a first-person pronoun. Once it has covered a word without a role,
    it also ends at any other new subject or clause.
    """

    def transition(window: int, symbol: str) -> Iterator[Arc]:
        weight = _NEGATION_WEIGHT if window and symbol in _HEADS else 1.0
        consumed = window < _NEGATION_WINDOW
        if symbol == NEGATION:
            window = _NEGATION_WINDOW
        elif symbol in (PAUSE, SPEAKER) or (
            consumed and symbol in (TARGET, TARGET_IS, JOINT, INTENT)
        ):
            window = 0
        elif symbol == OTHER:
            window = max(window - 1, 0)
        yield Arc(window, symbol, weight)

    return build(ROLES + _HEADS, 0, transition)


def reported_speech_transducer() -> Transducer:
    """Build a transducer that discounts a head in reported speech.

    Reported speech runs from an opening quote or a reporting verb to a closing quote. First-person
    reports count as the speaker's own words and are not discounted.
    """

    def transition(state: str, symbol: str) -> Iterator[Arc]:
        weight = (
            _REPORTED_SPEECH_WEIGHT if state == "reported" and symbol in _HEADS else 1.0
        )
        if symbol == UNQUOTE:
            state = "plain"
        elif symbol == REPORT:
            state = "repeated" if state == "speaker" else "reported"
        elif state in ("plain", "speaker") and symbol != FILLER:
            state = {QUOTE: "reported", SPEAKER: "speaker"}.get(symbol, "plain")
        yield Arc(state, symbol, weight)

    return build(ROLES + _HEADS, "plain", transition)


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into one that scores a clause from 0 to 1."""
    transducers = (
        insult_transducer(),
        threat_transducer(),
        target_transducer(),
        negation_transducer(),
        reported_speech_transducer(),
    )
    return reduce(compose, transducers)
