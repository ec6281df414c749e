"""Naive Python reference implementations of computations that can't be expressed in SQL."""

import csv
import io
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import permutations

from starloom.functions.csv_text import NULL_TOKENS


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_into_baskets(rows):
    baskets = defaultdict(set)
    for basket_id, item in rows:
        if basket_id is not None and item is not None:
            baskets[basket_id].add(item)
    return list(baskets.values())


def frequent_sets(baskets, min_support):
    """Map each frequent itemset of two or more items, as a sorted tuple, to its support count."""
    support_counts = {}

    def extend_itemset(items, supporting_baskets):
        for item, count in Counter(
            i
            for basket in supporting_baskets
            for i in basket
            if not items or i > items[-1]
        ).items():
            if count >= min_support:
                support_counts[(*items, item)] = count
                extend_itemset(
                    (*items, item),
                    [basket for basket in supporting_baskets if item in basket],
                )

    extend_itemset((), baskets)
    return {items: count for items, count in support_counts.items() if len(items) > 1}


def page_rank(baskets, iterations):
    """Map each item in the co-occurrence graph to its (degree, PageRank score)."""
    adjacency = defaultdict(Counter)
    for basket in baskets:
        for a, b in permutations(basket, 2):
            adjacency[a][b] += 1
    scores = {item: 1 / len(adjacency) for item in adjacency}
    for _ in range(iterations):
        contributions = {
            item: scores[item] / adjacency[item].total() for item in adjacency
        }
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in adjacency[item].items()
            )
            for item in adjacency
        }
    return {item: (len(adjacency[item]), scores[item]) for item in adjacency}


class CsvFile:
    """A CSV file from a delivery, parsed with the standard library."""

    def __init__(self, file_id, delivery_id, file_path, file_text):
        self.file_id = file_id
        self.delivery_id = delivery_id
        self.path = file_path
        lines = io.StringIO(file_text.removeprefix("\ufeff"), newline="").readlines()
        reader = csv.reader(lines)
        rows = [row for row in reader if lines[reader.line_num - 1].strip(" \t\r\n")]
        self.header = rows[0] if rows else []
        self.records = rows[1:]
        self.names = [field.strip().lower() for field in self.header]
        has_extra_fields = any(
            len(record) > len(self.header) for record in self.records
        )
        self.status = "empty" if not rows else "malformed" if has_extra_fields else "ok"

    def values(self, column):
        index = self.names.index(column) if column in self.names else len(self.names)
        fields = [
            record[index] if index < len(record) else "" for record in self.records
        ]
        return [None if field in NULL_TOKENS else field for field in fields]

    def rows(self, table):
        return (
            list(zip(*map(self.values, table.columns))) if self.status == "ok" else []
        )


def number(text):
    return Decimal(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text) else None


def typed(text, kind):
    """Cast a field to the given column type, returning None if it is null or the cast fails."""
    if text is None or kind == "string":
        return text
    if (value := number(text)) is None:
        return None
    if kind.startswith("decimal"):
        value = value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
        return (
            value if abs(value) < 10 ** (int(re.search(r"\d+", kind)[0]) - 2) else None
        )
    limit = 2**63 if kind == "bigint" else 2**31
    return int(value) if value == int(value) and -limit <= value < limit else None
