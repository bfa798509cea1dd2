"""Pattern grammar for abusive language: five small transducers over a clause's word classes.

Each transducer's output feeds the next. `insult` and `threat` detect patterns, `target` converts
them to matches based on who is targeted, and `negation` and `reported_speech` downweight matches in
their scope. So "you utter idiot" scores higher than "an idiot", while "you are not an idiot", "she
said that he is an idiot" and "this will kill the process" get little or no weight.
"""

from functools import reduce

from creditloom.llm.transducers import Arc, Transducer

# Input symbols: word and punctuation classes.
WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
PAUSE = "pause"
QUOTE = "quote"
_INPUT_SYMBOLS = [
    WORD,
    INSULT,
    INTENSIFIER,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    PAUSE,
    QUOTE,
]
# Output symbols emitted by the transducers.
ABUSE, THREAT, MATCH = "abuse", "threat", "match"

# Common English, German, French and Spanish words for each class. The tokeniser splits on
# apostrophes, so "ll" and "t" come from "I'll" and "don't".
WORD_CLASSES = {
    INTENSIFIER: """absolute bloody complete damn fucking total utter verdammte verdammter
        espèce sale maldita maldito""",
    VIOLENCE: """beat burn choke destroy hang hurt kill murder punch rape shoot stab strangle
        erschieße erschießen töte töten umbringen frapper tuer tuerai golpear matar mataré""",
    INTENT: "going gonna ll must shall should wanna want will werde werden allons vais vamos voy",
    TARGET: """her him them you your yourself yourselves dich dir du euch te toi tu vous
        eres tú usted ustedes vosotros""",
    NEGATION: "cannot hardly never no nobody not t kein keine nicht nie jamais pas nunca",
    REPORT: """called calling calls claimed claims quote quoted reported said says told wrote
        nannte sagte schrieb dit écrit traité dijo escribió llamó""",
}

# Initial insult lexicon. Fitting on labels reweights these entries and adds new ones.
SEED_INSULTS = """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron
    morons scum scumbag stupid arschloch dummkopf trottel vollidiot abruti connard crétin imbécile
    cabrón estúpido gilipollas idiota imbécil""".split()

# Window sizes: the number of following symbols each cue applies to.
_INTENT_REACH = 3
_TARGET_REACH = 5
_OBJECT_REACH = 3
_NEGATION_REACH = 4
_INTENSIFIED = 1.5
_AIMED = 2.0
_THREATENED = 3.0
_NEGATED = 0.1
_REPORTED = 0.15


def _update_cue_window(left: int, is_cue: bool, window_size: int) -> int:
    return window_size if is_cue else max(left - 1, 0)


def insult(is_intensified: bool, symbol: str) -> Arc:
    """Emit ABUSE for an insult, with a higher weight after an intensifier."""
    if symbol == INSULT:
        return Arc(False, ABUSE, _INTENSIFIED if is_intensified else 1.0)
    return Arc(symbol == INTENSIFIER, symbol)


def threat(intent_left: int, symbol: str) -> Arc:
    """Emit THREAT for a violent verb that follows an intent cue or is a leading imperative."""
    output = THREAT if symbol == VIOLENCE and intent_left else symbol
    return Arc(_update_cue_window(intent_left, symbol == INTENT, _INTENT_REACH), output)


def target(state: tuple[int, int], symbol: str) -> Arc:
    """Emit MATCH for all abuse, weighted higher if targeted, and for threats that have a target."""
    target_left, threat_left = state
    next_target_left = _update_cue_window(target_left, symbol == TARGET, _TARGET_REACH)
    if symbol == ABUSE:
        return Arc(
            (next_target_left, 0), MATCH, _AIMED if target_left or threat_left else 1.0
        )
    if (symbol == THREAT and target_left == _TARGET_REACH) or (
        symbol == TARGET and threat_left
    ):
        return Arc((next_target_left, 0), MATCH, _THREATENED)
    next_threat_left = (
        0
        if symbol == PAUSE
        else _update_cue_window(threat_left, symbol == THREAT, _OBJECT_REACH)
    )
    return Arc((next_target_left, next_threat_left), symbol)


def negation(left: int, symbol: str) -> Arc:
    """Downweight matches shortly after a negation. A pause or second negation ends the scope."""
    if symbol == PAUSE or (symbol == NEGATION and left):
        return Arc(0, symbol)
    weight = _NEGATED if symbol == MATCH and left else 1.0
    return Arc(
        _update_cue_window(left, symbol == NEGATION, _NEGATION_REACH), symbol, weight
    )


def reported_speech(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight matches after a reporting verb or inside quotes, as they are only mentions."""
    is_reported, is_quoted = state
    weight = _REPORTED if symbol == MATCH and (is_reported or is_quoted) else 1.0
    return Arc(
        (is_reported or symbol == REPORT, is_quoted != (symbol == QUOTE)),
        symbol,
        weight,
    )


# (initial state, transition function) for each transducer, in order of application.
CASCADE = [
    (False, insult),
    (1, threat),
    ((0, 0), target),
    (0, negation),
    ((False, False), reported_speech),
]


def clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    first, *rest = CASCADE
    transducers = [
        Transducer.of(*rule, [*_INPUT_SYMBOLS, ABUSE, THREAT, MATCH]) for rule in rest
    ]
    return reduce(
        Transducer.compose, transducers, Transducer.of(*first, _INPUT_SYMBOLS)
    )
