"""The classic English Porter2 stemmer as a Spark expression.

A document's words are joined into one string and every step of the algorithm is a few
``regexp_replace`` calls over that string. Stemming is therefore a plain projection: it needs no
shuffle, no dictionary and no Python worker, and it works unchanged on a stream.

The string is reversed first. Each suffix then directly follows a space, which is fast to match,
and conditions on the rest of the word become lookaheads. All conditions below read the word from
right to left, starting just before the suffix.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Markers appended to a word to prevent any suffix rule from matching it.
_DONE_MARKER = "\x01"
_STEP_APPLIED_MARKER = "\x02"

# Sentinel token added to both ends of a document so that every word has a space on both sides.
_BOUNDARY_MARKER = "\x03"

_VOWEL = "[aeiouy]"
_NON_VOWEL = "[^aeiouy ]"
_SYLLABLE_END = "[^aeiouywxY ]"
_AT_WORD_START = "(?= )"
_HAS_VOWEL = f"(?={_NON_VOWEL}*+{_VOWEL})"
_REGION = f"{_VOWEL}*+{_NON_VOWEL}++{_VOWEL}"
_IN_R1 = f"(?={_REGION})"
_IN_R2 = f"(?={_REGION}{_REGION})"
_SHORT_SYLLABLE = (
    f"(?:{_SYLLABLE_END}{_VOWEL}{_NON_VOWEL}|{_NON_VOWEL}{_VOWEL}{_AT_WORD_START})"
)
_SHORT_WORD = f"{_SHORT_SYLLABLE}{_NON_VOWEL}*+{_AT_WORD_START}"

# Exception lists from the Porter2 specification.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = "sky news howe atlas cosmos bias andes"
_INVARIANT_SINGULARS = "inning outing canning herring earring proceed exceed succeed"
_EXCEPTIONS = (
    _IRREGULAR
    | {word: word for word in _INVARIANT.split()}
    | {
        word + plural: word
        for word in _INVARIANT_SINGULARS.split()
        for plural in ("", "s")
    }
)

# Uppercase letters count as non-vowels. They mark a y that starts a word or follows a vowel, and
# they move the start of R1 to the end of the special prefixes.
_CONSONANT_Y = r"y(?<=[aeiouy ]y)(?<!\Gy)"
_SPECIAL_PREFIXES = {"gener": "gEner", "commun": "cOmmun", "arsen": "Arsen"}


class _Rule(NamedTuple):
    suffix: str
    replacement: str
    condition: str


def _make_rules(suffixes: str, replacement: str, condition: str = "") -> list[_Rule]:
    return [_Rule(suffix, replacement, condition) for suffix in suffixes.split()]


_VERB_SUFFIXES = "ed edly ing ingly"

# Suffix rules from the Porter2 specification, in the order they are applied.
_STEPS = {
    "1a": [
        *_make_rules("sses", "ss"),
        *_make_rules("ied ies", "ie", f"[^ ]?{_AT_WORD_START}"),
        *_make_rules("ied ies", "i", "[^ ]{2}"),
        *_make_rules("s", "", f"[^us ]{_HAS_VOWEL}"),
    ],
    "1b": [
        *_make_rules("eed eedly", "ee", _IN_R1),
        *_make_rules(_VERB_SUFFIXES, "e", f"{_HAS_VOWEL}(?:ta|lb|zi|{_SHORT_WORD})"),
        *_make_rules(_VERB_SUFFIXES, "", _HAS_VOWEL),
        *(
            _Rule(2 * letter + suffix, letter, _HAS_VOWEL)
            for letter in "bdfgmnprt"
            for suffix in _VERB_SUFFIXES.split()
        ),
    ],
    "1c": _make_rules("y Y", "i", f"{_NON_VOWEL}[^ ]"),
    "2": [
        *_make_rules("tional", "tion", _IN_R1),
        *_make_rules("enci", "ence", _IN_R1),
        *_make_rules("anci", "ance", _IN_R1),
        *_make_rules("abli", "able", _IN_R1),
        *_make_rules("entli", "ent", _IN_R1),
        *_make_rules("izer ization", "ize", _IN_R1),
        *_make_rules("ational ation ator", "ate", _IN_R1),
        *_make_rules("alism aliti alli", "al", _IN_R1),
        *_make_rules("fulness fulli", "ful", _IN_R1),
        *_make_rules("ousli ousness", "ous", _IN_R1),
        *_make_rules("iveness iviti", "ive", _IN_R1),
        *_make_rules("biliti bli", "ble", _IN_R1),
        *_make_rules("ogi", "og", f"{_IN_R1}l"),
        *_make_rules("lessli", "less", _IN_R1),
        *_make_rules("li", "", f"{_IN_R1}[cdeghkmnrt]"),
    ],
    "3": [
        *_make_rules("tional", "tion", _IN_R1),
        *_make_rules("ational", "ate", _IN_R1),
        *_make_rules("alize", "al", _IN_R1),
        *_make_rules("icate iciti ical", "ic", _IN_R1),
        *_make_rules("ful ness", "", _IN_R1),
        *_make_rules("ative", "", _IN_R2),
    ],
    "4": [
        *_make_rules("al ance ence er ic able ible ant ement ment ent", "", _IN_R2),
        *_make_rules("ism ate iti ous ive ize", "", _IN_R2),
        *_make_rules("ion", "", f"{_IN_R2}[st]"),
    ],
    "5": [
        *_make_rules("e", "", f"(?:{_IN_R2}|{_IN_R1}(?!{_SHORT_SYLLABLE}))"),
        *_make_rules("l", "", f"{_IN_R2}l"),
    ],
}


def _build_suffix_pattern(rules: Sequence[_Rule], suffixes: set[str]) -> str:
    """Build a regex that matches the characters ``rules`` strip from a reversed word.

    The longest match among the step's ``suffixes`` takes precedence, even if its condition fails.
    Rules that strip the same characters share one branch of the pattern.
    """
    branches = defaultdict(list)
    for suffix, replacement, condition in rules:
        common = commonprefix([suffix, replacement])
        longer = sorted(
            s.removesuffix(suffix) for s in suffixes - {suffix} if s.endswith(suffix)
        )
        not_longer = "".join(f"(?!{letters[::-1]})" for letters in longer)
        branches[suffix.removeprefix(common)[::-1]].append(
            common[::-1] + not_longer + condition
        )
    last_letters = "".join(sorted({rule.suffix[-1] for rule in rules}))
    alternation = "|".join(
        f"{chars}(?={'|'.join(guards)})" for chars, guards in branches.items()
    )
    return f"(?=[{last_letters}])(?:{alternation})"


def _apply_step(reversed_text: Column, rules: Sequence[_Rule]) -> Column:
    """Apply at most one rule to each word, using one regex pass per appended ending."""
    rules_by_ending = defaultdict(list)
    for rule in rules:
        common = commonprefix([rule.suffix, rule.replacement])
        rules_by_ending[rule.replacement.removeprefix(common)].append(rule)
    suffixes = {rule.suffix for rule in rules}
    deletion_rules = rules_by_ending.pop("", None)
    marker = _STEP_APPLIED_MARKER if deletion_rules else ""
    for ending, replacement_rules in rules_by_ending.items():
        pattern = _build_suffix_pattern(replacement_rules, suffixes)
        reversed_text = regexp_replace(
            reversed_text, f" {pattern}", f" {marker}{ending[::-1]}"
        )
    if deletion_rules:
        pattern = _build_suffix_pattern(deletion_rules, suffixes)
        reversed_text = regexp_replace(reversed_text, f" (?:{marker}|{pattern})", " ")
    return reversed_text


def _stem_exception(word: Column) -> Column:
    marked_stems = {
        exception: result + _DONE_MARKER for exception, result in _EXCEPTIONS.items()
    }
    stem_map = from_json(lit(json.dumps(marked_stems)), "map<string,string>")
    return when(word.isin(*marked_stems), stem_map[word]).otherwise(word)


def stem_words(words: Column) -> Column:
    """Stem an array of lowercase alphanumeric words, preserving their order."""
    boundary = array(lit(_BOUNDARY_MARKER))
    text = array_join(
        concat(boundary, transform(words, _stem_exception), boundary), " "
    )
    text = regexp_replace(text, _CONSONANT_Y, "Y")
    for prefix, marked_prefix in _SPECIAL_PREFIXES.items():
        text = replace(text, lit(f" {prefix}"), lit(f" {marked_prefix}"))

    reversed_text = reverse(text)
    for rules in _STEPS.values():
        reversed_text = _apply_step(reversed_text, rules)

    text = lower(reverse(replace(reversed_text, lit(_DONE_MARKER))))
    return array_remove(split(text, " "), _BOUNDARY_MARKER)


def stem(word: Column) -> Column:
    """Stem a single lowercase alphanumeric word."""
    return get(stem_words(array(word)), 0)
