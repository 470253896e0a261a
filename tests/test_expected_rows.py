"""Reports on small stores, with the expected rows written by hand."""

import pytest

from itemlake.operators import profile, scan
from tests.helpers import write_store

OLD = ['{"id":"a","n":1}', '{"id":"b","n":1}', '{"id":"c"}', '{"id":"d","n":2}']
NEW = ['{"id":"a","n":1.0}', '{"n":"1","id":"b"}', '{"id":"e","a-b":null,"a_b":[{"k":true}, []]}', '{"id":"d","n":2}',
       '{"n":3,"id":"d"}', '{"id":"d","n":3e0}', '{"id":1', ""]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    write_store(spark, folder, [OLD, NEW])
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_names_kept_by_each_policy(spark, root):
    got = rows(profile.filter_columns(spark, root), "name", "kept_strict", "kept_identifier", "n_items")
    assert got == {("id", True, True, 6), ("n", True, True, 5), ("a-b", False, False, 1), ("a_b", False, True, 1)}


def test_mixed_paths_have_an_example_of_each_kind(spark, root):
    got = rows(profile.choice_examples(spark, root), "path", "kind", "line_id", "example", "n_items")
    assert {r[:4] for r in got if r[0] == "n"} == {("n", "number", 100, "1.0"), ("n", "string", 101, "1")}
    assert {(r[0], r[1], r[4]) for r in got} == {("n", "number", 4), ("n", "string", 1), ("a_b[]", "map", 1), ("a_b[]", "list", 1)}


def test_tagged_items_are_decoded(spark, scratch):
    lines = ['{"id":{"Str":"a"},"n":{"Num":"1.50"},"b":{"Bool":false},"z":{"Nul":true},"m":{"Map":{"x":{"Num":"1"}}},'
             '"l":{"Lst":[{"Str":"x"},{"Num":"2"}]},"s":{"NumSet":["1","2","3"]}}',
             '{"id":{"Str":"b"},"n":{"Num":"one"}}', '{"id":{"str":"c"}}', '{"id":{"Str":"d"},"l":{"Lst":[1]}}', '{"id":"e"}']
    write_store(spark, scratch, [lines], encoding="tagged")
    got = rows(scan.decode_tagged_items(spark, scratch), "line_id", "attribute", "kind", "value", "n_elements")
    assert got == {(0, "id", "string", "a", None), (0, "n", "number", "1.50", None), (0, "b", "boolean", "false", None),
                   (0, "z", "null", None, None), (0, "m", "map", None, 1), (0, "l", "list", None, 2),
                   (0, "s", "number_set", None, 3)}
