"""Compile regular expressions into trigram queries that prefilter candidate texts.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a list of clauses (AND), a clause is
a set of alternatives (OR), and an alternative is a set of required trigrams (AND). Trigrams consist of three visible
ASCII characters, lowercased. An empty query has no constraints, so every text is a candidate.
"""

import re
import warnings
from collections.abc import Iterable
from re import _constants as nodes
from re import _parser as parser

Query = list[frozenset[frozenset[str]]]

TRIGRAM_PATTERN = r"(?=([!-~]{3}))"
# A subpattern that expands to more strings than this is treated as matching anything.
MAX_EXPANSIONS = 32
_REPEAT_OPCODES = (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)
# Nested character classes and class intersections, which Spark supports but Python parses as literal characters.
_NESTED_CLASS = re.compile(r"\[\^?\]?[^\]]*(?:\[|&&)")


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies. Spark-only syntax produces an empty query."""
    if _NESTED_CLASS.search(re.sub(r"\\.", "x", pattern)):
        return []
    try:
        with warnings.catch_warnings(action="ignore"):
            return _sequence_query(parser.parse(pattern))
    except re.error:
        return []


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return {
        trigram for clause in query for alternative in clause for trigram in alternative
    }


def _sequence_query(sequence: Iterable) -> Query:
    """Build a query by expanding runs of nodes that match few strings and recursing into the remaining nodes."""
    query, run = [], {""}
    for opcode, args in sequence:
        expansions = _expand_node(opcode, args)
        extended_run = _concat_expansions(run, expansions)
        if extended_run is None:
            query += _or_query([_trigrams(string)] for string in run)
            query += [] if expansions else _node_query(opcode, args)
        run = extended_run or expansions or {""}
    return query + _or_query([_trigrams(string)] for string in run)


def _node_query(opcode: object, args: tuple) -> Query:
    if opcode is nodes.SUBPATTERN or (opcode in _REPEAT_OPCODES and args[0] > 0):
        return _sequence_query(args[-1])
    if opcode is nodes.BRANCH:
        branches = [_sequence_query(branch) for branch in args[1]]
        if all(branches):
            return _or_query(
                max(query, key=lambda clause: min(map(len, clause)))
                for query in branches
            )
    return []


def _or_query(clauses: Iterable[Iterable[frozenset[str]]]) -> Query:
    """Combine clauses with OR, dropping redundant alternatives that are supersets of another."""
    alternatives = {alternative for clause in clauses for alternative in clause}
    if not all(alternatives):
        return []
    return [
        frozenset(
            candidate
            for candidate in alternatives
            if not any(other < candidate for other in alternatives)
        )
    ]


def _trigrams(string: str) -> frozenset[str]:
    return frozenset(re.findall(TRIGRAM_PATTERN, string))


def _expand_node(opcode: object, args: object) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or None if there are too many or they are unknown."""
    if opcode is nodes.LITERAL:
        return {chr(args).lower()} if " " <= chr(args) <= "~" else None
    if opcode is nodes.RANGE:
        codes = range(args[0], args[1] + 1)
        return (
            _union_expansions(_expand_node(nodes.LITERAL, code) for code in codes)
            if len(codes) <= 4
            else None
        )
    if opcode is nodes.IN:
        return _union_expansions(_expand_node(*member) for member in args)
    if opcode is nodes.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]))
    if opcode is nodes.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode in _REPEAT_OPCODES and args[1] <= 3:
        return _union_expansions(
            _expand_sequence(list(args[2]) * count)
            for count in range(args[0], args[1] + 1)
        )
    return {""} if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    expansions = {""}
    for node in sequence:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        prefixes
        and suffixes
        and _union_expansions(
            {prefix + suffix for suffix in suffixes} for prefix in prefixes
        )
    )


def _union_expansions(expansion_sets: Iterable[set[str] | None]) -> set[str] | None:
    merged = set()
    for expansions in expansion_sets:
        if expansions is None:
            return None
        merged |= expansions
    return merged if len(merged) <= MAX_EXPANSIONS else None
