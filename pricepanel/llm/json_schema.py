"""JSON Schema validation as a column expression over two variants: the value and its schema.

Supported keywords, at any depth: type, enum, const, minimum and maximum (inclusive or exclusive),
minLength, maxLength, pattern, items, minItems, maxItems, uniqueItems, required, properties, additionalProperties,
allOf, anyOf, oneOf, not, and local $ref, including recursive references. Any other keyword that could reject a
value is reported as unchecked, as are invalid regex patterns and unresolvable references.

Validation is a breadth-first traversal of *nodes* (``places``), each pairing a value with its schema. The branches
of a *combinator* (anyOf, oneOf, not; ``choices``) are traversed like any other node, but their violations
(``faults``) count only against that branch. Combinators are then evaluated from innermost to outermost.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
UNSUPPORTED_KEYWORDS = (
    "$dynamicRef additionalItems contains dependencies dependentRequired dependentSchemas if maxProperties "
    "minProperties multipleOf patternProperties prefixItems propertyNames unevaluatedItems unevaluatedProperties"
).split()

# ``under`` identifies the innermost enclosing combinator branch. ``refs`` lists the references followed since
# the traversal last descended into a child value, for cycle detection.
PARENT_BRANCH_FIELD = "under: struct<choice: string, option: int>"
COMBINATOR_SCHEMA = f"struct<name: string, path: string, keyword: string, options: int, {PARENT_BRANCH_FIELD}>"
WALK = f"""struct<
    places: array<struct<path: string, value: variant, schema: variant, {PARENT_BRANCH_FIELD}, refs: array<string>>>,
    faults: array<struct<text: string, {PARENT_BRANCH_FIELD}>>,
    choices: array<{COMBINATOR_SCHEMA}>
>"""
NUMBER_PATTERN = r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]\+?(-?0*[0-9]{1,2}))?$"
TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*+|[^-"0-9]++'


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused or referenced in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def canonical_variant(text: Column) -> Column:
    """Parse JSON into a variant, or null if malformed. Equal values produce identical ``to_json`` output.

    Variants sort keys and trim decimals, but store numbers with an exponent or many digits as doubles, which
    serialize differently. Those numbers are rewritten as plain decimals before parsing.
    """

    def normalize_number(token: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            F.regexp_extract(token, NUMBER_PATTERN, group) for group in range(1, 5)
        )
        shift = F.zeroifnull(exponent.try_cast("int"))
        zeros = F.repeat(F.lit("0"), F.abs(shift))
        point_pos = F.abs(shift) + F.length(integer_part) + shift
        expanded = F.overlay(
            F.concat(zeros, integer_part, fraction, zeros), F.lit("."), point_pos + 1, 0
        )
        trimmed = F.regexp_replace(expanded, r"^0+(?=[0-9])|\.?0*$", "")
        return F.when(token.rlike(NUMBER_PATTERN), F.concat(sign, trimmed)).otherwise(
            token
        )

    normalized = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), normalize_number
        ),
        "",
    )
    has_doubles = (
        text.rlike("[0-9][eE]|[.0-9]{38}") & F.try_parse_json(text).isNotNull()
    )
    return F.try_parse_json(F.when(has_doubles, normalized).otherwise(text))


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return sorted violations, e.g. ["$.city: missing", "$.days[1]: wrong type"], or [] if either input is null."""

    def process_level(state: Column, level: Column) -> Column:
        def visit(node: Column, index: Column) -> Column:
            node_id = F.concat_ws(".", level, index)
            return let(
                _fields(node["schema"]),
                lambda rules: _validate_node(node, rules, node_id, schema),
            )

        def merge_results(results: Column) -> Column:
            accumulated = (
                F.concat(F.flatten(results[name]), state[name])
                for name in ("faults", "choices")
            )
            return F.struct(
                _filter_checkable_nodes(F.flatten(results["places"])), *accumulated
            ).cast(WALK)

        return F.when(
            F.size(state["places"]) > 0,
            let(F.transform(state["places"], visit), merge_results),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        violations = F.aggregate(
            state["choices"], state["faults"], _evaluate_combinator
        )
        return F.array_sort(
            F.array_distinct(
                F.filter(violations, lambda violation: violation["under"].isNull())[
                    "text"
                ]
            )
        )

    def count_matches(variant: Column, pattern: str) -> Column:
        return F.zeroifnull(F.regexp_count(F.to_json(variant), F.lit(pattern)))

    # Schema depth is bounded by its number of opening braces. With $ref, it can repeat at every level of the value.
    depth_factor = F.when(
        count_matches(schema, r'"\$ref"') > 0, count_matches(value, r"[{\[]") + 1
    ).otherwise(1)
    root = F.struct(
        F.lit("$"), value.alias("value"), schema.alias("schema"), F.lit(None), F.array()
    )
    initial_state = F.struct(
        _filter_checkable_nodes(F.array(root)), F.array(), F.array()
    ).cast(WALK)
    return F.aggregate(
        F.sequence(F.lit(0), count_matches(schema, r"\{") * depth_factor),
        initial_state,
        process_level,
        finalize,
    )


def _filter_checkable_nodes(nodes: Column) -> Column:
    return F.filter(
        nodes, lambda node: node["value"].isNotNull() & node["schema"].isNotNull()
    )


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _fields(value: Column) -> Column:
    return _try_cast_variant(value, "map<string, variant>")


def _as_array(value: Column, element_type: str = "variant") -> Column:
    return _try_cast_variant(value, f"array<{element_type}>")


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _json_type(value: Column) -> Column:
    return let(
        F.schema_of_variant(value),
        lambda variant_type: F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isin("STRING", "BOOLEAN"), F.lower(variant_type))
        .when(variant_type == "VOID", "null")
        .when(_try_cast_variant(value, "double") % 1 == 0, "integer")
        .otherwise("number"),
    )


def _make_violation(
    node: Column, *parts: Column | str, is_certain: bool = True
) -> Column:
    """Build a violation struct. Unchecked keywords (``is_certain=False``) are always reported but never fail a branch."""
    message = F.concat(node["path"], *map(F.lit, parts))
    return F.struct(
        message.alias("text"), F.when(F.lit(is_certain), node["under"]).alias("under")
    )


def _validate_node(
    node: Column, rules: Column, node_id: Column, root_schema: Column
) -> Column:
    """Validate a node and return its children (``places``), violations (``faults``) and combinators (``choices``)."""
    ref = _try_cast_variant(rules["$ref"], "string")
    ref_schema = F.when(
        ref.rlike("^#(/|$)") & ~F.array_contains(node["refs"], ref),
        _resolve_ref(ref, root_schema),
    )
    ref_node = node.withField("schema", ref_schema).withField(
        "refs", F.concat(node["refs"], F.array(ref))
    )
    children = [
        _child_nodes(node, rules),
        F.transform(
            _as_array(rules["allOf"]),
            lambda subschema: node.withField("schema", subschema),
        ),
    ]

    def expand_combinator(keyword: str) -> tuple[Column, Column]:
        subschemas = (
            F.array(rules[keyword]) if keyword == "not" else _as_array(rules[keyword])
        )
        combinator_id = F.concat(node_id, F.lit(keyword)).alias("choice")
        is_present = rules[keyword].isNotNull()

        def make_branch(subschema: Column, index: Column) -> Column:
            return node.withField("schema", subschema).withField(
                "under", F.struct(combinator_id, index.alias("option"))
            )

        combinator = F.struct(
            combinator_id,
            node["path"],
            F.lit(keyword),
            F.size(subschemas),
            node["under"],
        ).cast(COMBINATOR_SCHEMA)
        return F.when(is_present, F.transform(subschemas, make_branch)), F.when(
            is_present, F.array(combinator)
        )

    branches, combinators = zip(*map(expand_combinator, COMBINATOR_KEYWORDS))
    unchecked = _concat_non_null(
        F.filter(F.map_keys(rules), lambda keyword: keyword.isin(UNSUPPORTED_KEYWORDS)),
        F.when(ref.isNotNull() & ref_schema.isNull(), F.lit(["$ref"])),
        F.when(~_is_valid_regex(rules["pattern"]), F.lit(["pattern"])),
    )
    violations = _concat_non_null(
        let(
            _json_type(node["value"]),
            lambda json_type: _node_violations(node, rules, json_type),
        ),
        F.transform(
            unchecked,
            lambda keyword: _make_violation(
                node, ": unchecked ", keyword, is_certain=False
            ),
        ),
    )
    next_nodes = _concat_non_null(
        *children, *branches, F.when(ref.isNotNull(), F.array(ref_node))
    )
    return F.struct(
        next_nodes.alias("places"),
        violations.alias("faults"),
        _concat_non_null(*combinators).alias("choices"),
    )


def _resolve_ref(ref: Column, root_schema: Column) -> Column:
    """Resolve a JSON pointer such as "#/$defs/address" against the root schema."""

    def resolve_segment(node: Column, segment: Column) -> Column:
        key = F.regexp_replace(F.regexp_replace(segment, "~1", "/"), "~0", "~")
        return F.coalesce(
            F.try_element_at(_fields(node), key),
            F.get(_as_array(node), key.try_cast("int")),
        )

    return F.aggregate(
        F.regexp_extract_all(ref, F.lit("/([^/]*)")), root_schema, resolve_segment
    )


def _is_valid_regex(pattern: Column) -> Column:
    """Check that a pattern compiles. Uses ``try_reflect`` because Spark's regex functions raise on invalid patterns."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        _try_cast_variant(pattern, "string"),
    )
    return F.when(pattern.isNotNull(), compiled.isNotNull())


def _node_violations(node: Column, rules: Column, json_type: Column) -> Column:
    value = node["value"]
    text = _try_cast_variant(node["value"], "string")
    allowed_types = F.coalesce(
        _as_array(rules["type"], "string"),
        F.array(_try_cast_variant(rules["type"], "string")),
    )
    number = F.when(
        json_type.isin("integer", "number"), _try_cast_variant(value, "double")
    )
    length = F.when(json_type == "string", F.length(text))
    pattern = rules["pattern"]
    items = F.transform(_as_array(value), lambda item: F.to_json(item))

    def get_keyword(name: str, data_type: str = "double") -> Column:
        return _try_cast_variant(rules[name], data_type)

    # Comparisons short-circuit on a null left operand. The keyword goes on the left so an absent one costs only a lookup.
    failure_conditions = {
        "not allowed": rules.isNull() & (F.to_json(node["schema"]) == "false"),
        "wrong type": ~F.exists(
            allowed_types,
            lambda name: (name == json_type)
            | ((name == "number") & (json_type == "integer")),
        ),
        "not in enum": ~F.exists(
            _as_array(rules["enum"]),
            lambda option: F.to_json(option) == F.to_json(value),
        ),
        "not the constant": F.to_json(rules["const"]) != F.to_json(value),
        "below minimum": (get_keyword("minimum") > number)
        | (get_keyword("exclusiveMinimum") >= number),
        "above maximum": (get_keyword("maximum") < number)
        | (get_keyword("exclusiveMaximum") <= number),
        "too short": (get_keyword("minLength") > length)
        | (get_keyword("minItems") > F.array_size(items)),
        "too long": (get_keyword("maxLength") < length)
        | (get_keyword("maxItems") < F.array_size(items)),
        "repeated items": F.when(
            get_keyword("uniqueItems", "boolean"), F.array_distinct(items) != items
        ),
        "no match": F.when(
            _is_valid_regex(pattern) & (json_type == "string"),
            ~F.rlike(text, _try_cast_variant(pattern, "string")),
        ),
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(condition, _make_violation(node, f": {message}"))
                for message, condition in failure_conditions.items()
            )
        )
    )
    missing_fields = F.array_except(
        _as_array(rules["required"], "string"), F.map_keys(_fields(value))
    )
    return _concat_non_null(
        violations,
        F.transform(
            missing_fields, lambda name: _make_violation(node, ".", name, ": missing")
        ),
    )


def _child_nodes(node: Column, rules: Column) -> Column:
    """Return a child node for each object field or array item."""

    def make_child(path_suffix: Column, value: Column, subschema: Column) -> Column:
        child = node.withField("path", F.concat(node["path"], path_suffix)).withField(
            "refs", F.slice(node["refs"], 1, 0)
        )
        return child.withField("value", value).withField("schema", subschema)

    def make_field_node(entry: Column) -> Column:
        subschema = F.coalesce(
            F.try_element_at(_fields(rules["properties"]), entry["key"]),
            rules["additionalProperties"],
        )
        return make_child(F.concat(F.lit("."), entry["key"]), entry["value"], subschema)

    def make_item_node(element: Column, index: Column) -> Column:
        return make_child(F.format_string("[%d]", index), element, rules["items"])

    value = node["value"]
    return F.coalesce(
        F.transform(F.map_entries(_fields(value)), make_field_node),
        F.transform(_as_array(value), make_item_node),
    )


def _evaluate_combinator(faults: Column, choice: Column) -> Column:
    """Count a combinator's valid branches and append a violation if it is not satisfied."""
    failed_branches = F.filter(
        faults, lambda violation: violation["under"]["choice"] == choice["name"]
    )["under"]["option"]
    num_valid = choice["options"] - F.size(F.array_distinct(failed_branches))
    keyword = choice["keyword"]

    def append_violation(num_valid: Column) -> Column:
        message = (
            F.when(keyword == "not", F.when(num_valid > 0, ": not allowed"))
            .when(num_valid == 0, ": fits no alternative")
            .when((keyword == "oneOf") & (num_valid > 1), ": fits several alternatives")
        )
        return F.when(message.isNull(), faults).otherwise(
            F.concat(faults, F.array(_make_violation(choice, message)))
        )

    return let(num_valid, append_violation)
