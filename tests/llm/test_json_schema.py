"""Test JSON Schema constraints at their boundary values and on types they do not apply to."""

import json

from pyspark.sql import functions as F

from pricepanel.llm.json_schema import canonical_variant, find_schema_violations

STRING_LENGTH_SCHEMA = {"minLength": 2, "maxLength": 3}
ARRAY_SCHEMA = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
EXCLUSIVE_RANGE_SCHEMA = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
ALL_OF_SCHEMA = {
    "allOf": [
        {"required": ["a"]},
        {"properties": {"b": {"allOf": [{"type": "string"}]}}},
    ]
}
NULLABLE_SCHEMA = {
    "properties": {
        "a": {"anyOf": [{"type": "string", "pattern": "^x[0-9]"}, {"type": "null"}]}
    }
}
ONE_OF_SCHEMA = {
    "items": {
        "oneOf": [
            {"type": "integer"},
            {"minimum": 2, "not": {"anyOf": [{"const": 5}, {"const": 2.5}]}},
        ]
    }
}
TREE_SCHEMA = {
    "$defs": {
        "a/b": {"required": ["name"], "properties": {"kids": {"items": {"$ref": "#"}}}}
    },
    "anyOf": [{"type": "null"}, {"type": "object", "$ref": "#/$defs/a~1b"}],
}
LINKED_LIST_SCHEMA = {
    "properties": {
        "next": {"$ref": "#"},
        "n": {"type": "integer"},
        "m": {"$ref": "#/properties/n"},
    }
}
CASES = [
    (NULLABLE_SCHEMA, {"a": "x1y"}, []),
    (NULLABLE_SCHEMA, {"a": None}, []),
    (NULLABLE_SCHEMA, {"a": 5}, ["$.a: fits no alternative"]),
    (NULLABLE_SCHEMA, {"a": "yx1"}, ["$.a: fits no alternative"]),
    ({"pattern": "b+"}, "a", ["$: no match"]),
    ({"pattern": "b+"}, 7, []),
    (ONE_OF_SCHEMA, [1, 5, 3.5], []),
    (
        ONE_OF_SCHEMA,
        [3, 0.5, 2.5],
        [
            "$[0]: fits several alternatives",
            *(f"$[{i}]: fits no alternative" for i in (1, 2)),
        ],
    ),
    (TREE_SCHEMA, {"name": 1, "kids": [None, {"name": 2, "kids": [{"name": 3}]}]}, []),
    (
        TREE_SCHEMA,
        {"name": 1, "kids": [None, {"name": 2, "kids": [{}]}]},
        ["$: fits no alternative"],
    ),
    (
        LINKED_LIST_SCHEMA,
        json.loads('{"next":' * 9 + '{"m": "x"}' + "}" * 9),
        ["$" + ".next" * 9 + ".m: wrong type"],
    ),
    (
        {"pattern": "(", "multipleOf": 2, "title": "T"},
        "a",
        ["$: unchecked multipleOf", "$: unchecked pattern"],
    ),
    ({"anyOf": [{"$ref": "other.json"}]}, 1, ["$: unchecked $ref"]),
    ({"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, 1, ["$: unchecked $ref"]),
    (STRING_LENGTH_SCHEMA, "é", ["$: too short"]),
    (STRING_LENGTH_SCHEMA, "ab", []),
    (STRING_LENGTH_SCHEMA, "ééé", []),
    (STRING_LENGTH_SCHEMA, "abcd", ["$: too long"]),
    (STRING_LENGTH_SCHEMA, 12345, []),
    (ARRAY_SCHEMA, [], ["$: too short"]),
    (ARRAY_SCHEMA, [1, "1"], []),
    (ARRAY_SCHEMA, [{"a": 1, "b": 2}, {"b": 2, "a": 1}], ["$: repeated items"]),
    (ARRAY_SCHEMA, [None, 2, None], ["$: repeated items", "$: too long"]),
    (ARRAY_SCHEMA, "", []),
    ({"uniqueItems": False}, [1, 1], []),
    (EXCLUSIVE_RANGE_SCHEMA, 0, ["$: below minimum"]),
    (EXCLUSIVE_RANGE_SCHEMA, 0.5, []),
    (EXCLUSIVE_RANGE_SCHEMA, 1, ["$: above maximum"]),
    (EXCLUSIVE_RANGE_SCHEMA, "7", []),
    ({"const": {"a": 1, "b": 2}}, {"b": 2, "a": 1}, []),
    ({"const": 1}, "1", ["$: not the constant"]),
    ({"const": None}, 0, ["$: not the constant"]),
    (ALL_OF_SCHEMA, {"a": 1, "b": "x"}, []),
    (ALL_OF_SCHEMA, {"b": 1}, ["$.a: missing", "$.b: wrong type"]),
]


def test_validates_bounds_constants_combinators_and_refs(spark):
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, _ in CASES]
    df = spark.createDataFrame(rows, "schema string, value string")
    actual = df.select(
        find_schema_violations(F.parse_json("value"), F.parse_json("schema"))
    ).collect()
    assert [row[0] for row in actual] == [expected for *_, expected in CASES]


def test_canonical_variant_normalizes_numbers_and_preserves_strings(spark):
    inputs_by_canonical = {
        "100": ["100", "100.0", "1e2", "1.0E+02", "10000e-2", "100." + "0" * 50],
        "-0.0015": ["-0.00150", "-1.5e-3", "-15E-4"],
        "0": ["0", "-0.0", "0e7", "-0e-7"],
        "1.0E60": ["1e60", "1" + "0" * 60],
        '{"1e2":["\\"2e1",true,30]}': ['{"1e2": ["\\"2e1", true, 3e1]}'],
        None: ["1e", "01e2", '["1e2', None],
    }
    df = spark.createDataFrame(
        [(text,) for texts in inputs_by_canonical.values() for text in texts],
        "text string",
    )
    actual = df.select("text", F.to_json(canonical_variant(F.col("text")))).collect()
    assert dict(actual) == {
        text: canonical
        for canonical, texts in inputs_by_canonical.items()
        for text in texts
    }
