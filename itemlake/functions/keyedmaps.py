"""Profiles of documents in which some maps use data, such as ids, as member names.

Such a map has a new name for nearly every document, so a schema with a column per name would
grow with the data. Given the paths of these maps, a document's paths hold ``{}`` in place of
their names. The profile of a batch is counted here, in Arrow-batched tasks, and is as small as
its schema once all keyed maps are known."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle

from itemlake.functions.itemjson import PLAIN_NUMBER, at_any_depth, decoded, profile_segment

# A row is a path's count for one kind of value, or one member name of its maps.
COUNTS = pa.schema([("table_id", pa.int64()), ("path", pa.string()), ("depth", pa.int32()), ("kind", pa.string()), ("name", pa.string()),
                    ("n_items", pa.int64()), ("n_maps", pa.int64()), ("n_members", pa.int64()),
                    ("max_int_digits", pa.int32()), ("max_scale", pa.int32()), ("has_exp", pa.bool_())])


class Counts:
    """What is counted of one table's documents in a batch."""

    def __init__(self, table_id: int, keyed: frozenset[str]):
        self.table_id, self.keyed = table_id, keyed
        self.kinds: dict[tuple[str, str], list] = {}
        self.names: dict[str, set[str]] = {}

    def add(self, document) -> None:
        """Counts a decoded document."""
        seen: set = set()
        # Values that are still to be looked at, whatever their depth: (value, path, depth).
        todo = [(v, profile_segment(name), 1) for name, v in document[1]]
        while todo:
            (kind, payload, _), path, depth = todo.pop()
            # n_items, n_maps, n_members, digits before and after the point, exponent seen, depth
            at = self.kinds.setdefault((path, kind), [0, 0, 0, None, None, False, depth])
            if (path, kind) not in seen:
                seen.add((path, kind))
                at[0] += 1
            if kind == "number":
                digits = PLAIN_NUMBER.fullmatch(payload)
                if digits:
                    at[3] = max(at[3] or 0, len(digits[1]))
                    at[4] = max(at[4] or 0, len(digits[2] or ""))
                else:
                    at[5] = True
            elif kind == "list":
                todo += [(v, path + "[]", depth + 1) for v in payload]
            elif kind == "map":
                at[1] += 1
                at[2] += len(payload)
                self.names.setdefault(path, set()).update(profile_segment(name) for name, _ in payload)
                below = (lambda name: "{}") if path in self.keyed else (lambda name: "." + profile_segment(name))
                todo += [(v, path + below(name), depth + 1) for name, v in payload]

    def rows(self) -> list[tuple]:
        """In the order of COUNTS."""
        return [(self.table_id, path, depth, kind, None, n, maps, members, digits, scale, exponent)
                for (path, kind), (n, maps, members, digits, scale, exponent, depth) in self.kinds.items()] + [
                    (self.table_id, path, None, None, name, *[None] * 6) for path, names in self.names.items() for name in names]


def counted(tags: dict[str, str], keyed: dict[int, frozenset[str]]):
    """A function for ``mapInArrow`` over valid lines (table_id, line, tagged): rows of COUNTS, with
    the maps at the paths ``keyed`` of each table taken as keyed."""
    def run(batches):
        for batch in batches:
            tables: dict[int, Counts] = {}
            for table_id, line, tagged in zip(*(c.to_pylist() for c in batch.columns)):
                if table_id not in tables:
                    tables[table_id] = Counts(table_id, keyed.get(table_id, frozenset()))
                tables[table_id].add(at_any_depth(line, lambda deep: decoded(line, tagged, tags, deep)))
            rows = [row for counts in tables.values() for row in counts.rows()]
            columns = zip(*rows) if rows else [[]] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([pa.array([x.encode("utf-8", "replace").decode() if isinstance(x, str) else x for x in c], f.type)
                                              for c, f in zip(columns, COUNTS)], schema=COUNTS)
    return run


# The counting travels with the job, as the parser does.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["counted"]))
