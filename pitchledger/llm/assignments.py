"""Parse assignments in source code and config files and score their literals as potential secrets.

Crawled text has no language label, so a single lenient, linear-time lexer handles Python,
JavaScript, Java, Go, C, PHP, Ruby, shell, JSON, YAML, TOML, INI, XML and Dockerfiles. Setters,
key-value calls and passwords in URLs are also treated as assignments.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Keywords in a target name, weighted by how likely the assigned value is to be a secret.
SENSITIVE_WORD_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.8,
    "pwd": 0.7,
    "pass": 0.7,
    "auth": 0.7,
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint expiry field file header hint id label length message method name path"
    " pattern policy prompt size timeout type uri url".split()
)
# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*+|<.*>|\{.*\}|\$[{(].*|%.*[s%]|none|null|nil|true|false|todo|change[-_ ]?(me|it)"
    r"|redacted|example|password|your[-_ ].*",
    re.IGNORECASE,
)
# Values at least this long get the full score; shorter ones are scaled proportionally.
_FULL_SCORE_LENGTH = 10
_MAX_TARGET_LENGTH = 160

# Prefilter: text that does not match this pattern contains no assignments.
ASSIGNMENT_HINT_PATTERN = r"[=:<]|\w\(|#define|ENV "

_NAME_PATTERN = r"[$@]?[A-Za-z_]\w*+(?:(?:[.-]|->)\w++)*+"
_KEY_PATTERN = rf"[\w.:-]{{1,{_MAX_TARGET_LENGTH}}}+"
_OPERATOR_PATTERN = re.compile(
    r"""[=:](?i:(?<=\bname.)|(?<=\bkey.)|(?<=\bname["'].)|(?<=\bkey["'].))"""
    rf""" *+["']?(?P<setting>{_KEY_PATTERN})["']?[,\s]++["']?[vV]alue["']?[=:]"""
    r"""|=[=>]?"""
    r"""|: ?&?(?:str|[sS]tring|bytes|Final(?:\[str\])?) *=|:[=:/]?"""
    r"""|<(?P<tag>[\w.-]++)>(?=(?P<content>[^<\n]++)</)"""
    r"""|#define +(?P<macro>\w++)|ENV +(?P<variable>\w++)(?= ++[^=])"""
    rf"""|\((?<=\w\()(?:["'](?P<key>{_KEY_PATTERN})["'] *+,)?"""
)
# Key-value calls such as ``put("name", value)`` and setters such as ``setName(value)``.
_KEY_VALUE_CALL_PATTERN = re.compile(r"add|define|env|fetch|get|put|set", re.IGNORECASE)
_SETTER_PATTERN = re.compile(r"(?i:set|with)[A-Z_]")
# A multiline string in triple quotes or backticks, or a YAML block scalar.
_MULTILINE_VALUE_PATTERN = re.compile(
    r"""[ \t]*+(?:[rbuf]{0,2}(?P<quote>"{3}|'{3}|`)"""
    r"""(?P<quoted>(?:(?!(?P=quote)).)*+\n(?s:(?!(?P=quote)).)*+)(?P=quote)"""
    r"""|[|>][+-]?\r?\n(?P<indent> ++)(?P<block>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]*+)*+))"""
)
_TARGET_PATTERN = re.compile(
    rf"""(?<![\w$@])(?P<name>{_NAME_PATTERN})(?:["']\]?| string|\[\])?[ \t]*+(?P<adds>[+.])?\Z"""
)
_TERM_PATTERN = re.compile(
    r"""[ \t]*+(?:(?P<group>\()\s*+)?(?:"""
    r"""[rbuf@]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)"""
    rf"""|(?:\$\{{)?(?P<name>{_NAME_PATTERN})\}}?+(?=[\s+,;)\]}}]|\Z))"""
)
_CONCAT_PATTERN = re.compile(r"""\s*+\+\s*+| \. |[ \t]*+(?=["'])""")
_GROUPED_CONCAT_PATTERN = re.compile(r"""\s*+(?:\+\s*+|(?=["']))""")
_INTERPOLATION_PATTERN = re.compile(r"\$?\{(\w+)\}|^\$(\w+)$")
_UNQUOTED_VALUE_PATTERN = re.compile(r"""[ \t]*+([^\s"'`,;&()\[\]{}]++)""")
_END_OF_VALUE_PATTERN = re.compile(r"[ \t]*+(?:[;&#\r\n]|\Z)")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Assignment(NamedTuple):
    """A target name, its literal spans and the indices of the assignments it references."""

    name: str
    literals: list[tuple[int, int]]
    sources: list[int]


class ScoredLiteral(NamedTuple):
    """A literal span, the highest-scoring target it flows into and whether it is assigned directly."""

    start: int
    end: int
    target: str
    score: float
    direct: bool


def score_literals(text: str) -> Iterator[ScoredLiteral]:
    """Yield literals assigned to a sensitive name, directly or via constants and concatenation."""
    assignments = [*parse_assignments(text), *_find_url_passwords(text)]
    lengths, scores = [], []
    for name, literals, sources in assignments:
        length = sum(end - start for start, end in literals) + sum(
            lengths[i] for i in sources
        )
        lengths.append(min(length, _FULL_SCORE_LENGTH))
        scores.append(score_name_sensitivity(name) * lengths[-1] / _FULL_SCORE_LENGTH)
    # Sources precede their dependents, so one backward pass propagates scores to all literals.
    targets = list(range(len(assignments)))
    for index in reversed(range(len(assignments))):
        score, target = scores[index], targets[index]
        for source in assignments[index].sources:
            if score > scores[source]:
                scores[source], targets[source] = score, target
        for span in assignments[index].literals if score else ():
            yield ScoredLiteral(*span, assignments[target].name, score, target == index)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any casing style, suggests a secret."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    bigrams = map(str.__add__, words, words[1:])
    return max(SENSITIVE_WORD_WEIGHTS.get(word, 0.0) for word in [*words, *bigrams])


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in order, resolving each variable reference to its latest assignment."""
    assignments, symbol_table = [], {}
    position = multiline_end = 0
    while operator_match := _OPERATOR_PATTERN.search(text, position):
        name, is_append = _parse_target(operator_match, position)
        position = operator_match.end()
        if not name:
            continue
        if operator_match["tag"]:
            literals, references = [operator_match.span("content")], []
        elif position >= multiline_end and (
            value_match := _MULTILINE_VALUE_PATTERN.match(text, position)
        ):
            # Keep scanning inside the multiline value, since it may contain embedded config.
            literals, references, multiline_end = (
                [value_match.span(value_match.lastgroup)],
                [],
                value_match.end(),
            )
        else:
            literals, references, position = _parse_value(text, position, symbol_table)
        literals = [
            span for span in literals if not _PLACEHOLDER_PATTERN.fullmatch(text, *span)
        ]
        references = [*references, name] if is_append else references
        sources = [
            symbol_table[key]
            for key in map(_normalise_variable_name, references)
            if key in symbol_table
        ]
        symbol_table[_normalise_variable_name(name)] = len(assignments)
        assignments.append(Assignment(name, literals, sources))
    return assignments


def _find_url_passwords(text: str) -> Iterator[Assignment]:
    for url_match in _URL_PASSWORD_PATTERN.finditer(text):
        if not _PLACEHOLDER_PATTERN.fullmatch(url_match[1]):
            yield Assignment("password", [url_match.span(1)], [])


def _parse_target(operator_match: re.Match, position: int) -> tuple[str | None, bool]:
    """Return the operator's target name, if any, and whether it appends to the existing value."""
    if (
        name := operator_match["setting"]
        or operator_match["tag"]
        or operator_match["macro"]
        or operator_match["variable"]
    ):
        return name, False
    # Unlike a target, a function name may be part of the value that ended at ``position``.
    is_call = operator_match[0].startswith("(")
    search_start = max(
        0 if is_call else position, operator_match.start() - _MAX_TARGET_LENGTH
    )
    target = operator_match[0] not in ("==", "::", ":/") and _TARGET_PATTERN.search(
        operator_match.string, search_start, operator_match.start()
    )
    if not target:
        return None, False
    if not is_call:
        return target["name"], bool(target["adds"])
    if (_KEY_VALUE_CALL_PATTERN if operator_match["key"] else _SETTER_PATTERN).match(
        _normalise_variable_name(target["name"])
    ):
        return operator_match["key"] or target["name"], False
    return None, False


def _normalise_variable_name(name: str) -> str:
    """Strip sigils and qualifiers, so that ``self.key`` and ``$key`` both become ``key``."""
    return re.split(r"[$@.>]", name)[-1]


def _parse_value(
    text: str, start: int, symbol_table: dict[str, int]
) -> tuple[list, list[str], int]:
    """Return the literal spans, references and end offset of the concatenation at ``start``."""
    literals, references = [], []
    position, concat_pattern = start, _CONCAT_PATTERN
    while term := _TERM_PATTERN.match(text, position):
        position = term.end()
        concat_pattern = _GROUPED_CONCAT_PATTERN if term["group"] else concat_pattern
        if term["name"]:
            references.append(term["name"])
        else:
            references += map("".join, _INTERPOLATION_PATTERN.findall(term["text"]))
            if _INTERPOLATION_PATTERN.sub("", term["text"]):
                literals.append(term.span("text"))
        if not (concat_match := concat_pattern.match(text, position)):
            break
        position = concat_match.end()
    if literals or any(
        _normalise_variable_name(name) in symbol_table for name in references
    ):
        return literals, references, position
    # Config files allow unquoted values, which must extend to the end of the line or statement.
    unquoted = _UNQUOTED_VALUE_PATTERN.match(text, start)
    if (
        unquoted
        and _END_OF_VALUE_PATTERN.match(text, unquoted.end())
        and not _looks_like_code(unquoted[1])
    ):
        literals.append(unquoted.span(1))
    return literals, [], unquoted.end() if unquoted else position


def _looks_like_code(value: str) -> bool:
    """Check whether an unquoted value looks like a variable, type or path rather than a secret."""
    return value[0] in "$/" or re.fullmatch(r"[A-Za-z_.]+", value) is not None
