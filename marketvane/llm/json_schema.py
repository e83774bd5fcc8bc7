"""Validate JSON values against JSON Schemas stored in a column.

The following keywords are supported at any depth: type, enum, const, inclusive and exclusive
numeric bounds, bounds on string length, item count and property count, uniqueItems, required,
properties, additionalProperties and items. A value subject to any other validation keyword fails
validation with an error such as ``$.code: unchecked keyword pattern``. Annotations and keywords
that JSON Schema does not define are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketvane.llm.columns import bind_once

# JSON types by the first character of the serialized value. All other values are numbers.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Unsupported validation keywords, from draft 3 to 2020-12.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef $recursiveRef $ref additionalItems allOf anyOf contains dependencies"
    " dependentRequired dependentSchemas disallow divisibleBy else extends if maxContains"
    " minContains multipleOf not oneOf pattern patternProperties prefixItems propertyNames then"
    " unevaluatedItems unevaluatedProperties"
).split()

# Regexes matching the JSON of older-draft forms of otherwise supported keywords.
_UNSUPPORTED_KEYWORD_FORMS = {
    "exclusiveMaximum": "^(true|false)",
    "exclusiveMinimum": "^(true|false)",
    "items": r"^\[",
}


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return an array of schema violations, such as ``$.limit: maximum``.

    Both arguments are variant columns. The value is traversed breadth-first, using the number of
    opening braces in the schema as an upper bound on its depth.
    """
    empty_errors = F.array().cast("array<string>")
    initial_state = _make_traversal_state(
        F.array(_make_node(F.lit("$"), value, schema)), empty_errors
    )
    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(schema), F.lit(r"\{")))

    def validate_level(state: Column, _: Column) -> Column:
        errors = F.flatten(F.transform(state["nodes"], _find_node_violations))
        children = F.flatten(F.transform(state["nodes"], _get_child_nodes))
        return _make_traversal_state(children, F.concat(state["errors"], errors))

    return F.aggregate(
        levels, initial_state, validate_level, lambda state: state["errors"]
    )


def _make_traversal_state(nodes: Column, errors: Column) -> Column:
    return F.struct(nodes.alias("nodes"), errors.alias("errors"))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _value(node: Column, data_type: str) -> Column:
    return F.try_variant_get(node["value"], "$", data_type)


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object field or array element that has a subschema."""
    properties = _get_keyword(node, "properties", "map<string, variant>")

    def make_field_node(entry: Column) -> Column:
        property_schema = F.try_element_at(properties, entry["key"])
        schema = F.coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat(node["path"], F.lit("."), entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], index)
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    fields = F.transform(
        F.map_entries(_value(node, "map<string, variant>")), make_field_node
    )
    elements = F.transform(_value(node, "array<variant>"), make_element_node)
    children = F.coalesce(fields, elements, F.array())
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _find_node_violations(node: Column) -> Column:
    type_lookup = F.create_map(
        *(F.lit(text) for entry in _TYPES_BY_FIRST_CHAR.items() for text in entry)
    )
    first_char = F.left(F.to_json(node["value"]), F.lit(1))
    json_type = F.coalesce(F.try_element_at(type_lookup, first_char), F.lit("number"))
    violations = bind_once(
        json_type, lambda json_type: _find_violated_keywords(node, json_type)
    )
    present_keys = F.map_keys(_value(node, "map<string, variant>"))
    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"), present_keys
    )
    violations = F.concat(violations, _find_unsupported_keywords(node))
    return F.concat(
        F.transform(
            violations, lambda name: F.format_string("%s: %s", node["path"], name)
        ),
        F.transform(
            F.coalesce(missing_keys, F.array()),
            lambda name: F.format_string("%s.%s: required", node["path"], name),
        ),
    )


def _find_unsupported_keywords(node: Column) -> Column:
    def is_unsupported(name: Column, value: Column) -> Column:
        condition = name.isin(_UNSUPPORTED_KEYWORDS)
        for keyword, pattern in _UNSUPPORTED_KEYWORD_FORMS.items():
            condition |= (name == keyword) & F.to_json(value).rlike(pattern)
        return condition

    keywords = F.try_variant_get(node["schema"], "$", "map<string, variant>")
    names = F.coalesce(F.map_keys(F.map_filter(keywords, is_unsupported)), F.array())
    return F.transform(names, lambda name: F.concat(F.lit("unchecked keyword "), name))


def _find_violated_keywords(node: Column, json_type: Column) -> Column:
    number = F.when(json_type == "number", _value(node, "double"))
    length = F.when(json_type == "string", F.length(_value(node, "string")))
    actual_types = F.array(
        json_type, F.when(number == F.rint(number), "integer").otherwise(json_type)
    )
    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    enum_values = _variants_to_json(_get_keyword(node, "enum", "array<variant>"))
    items = F.when(json_type == "array", _value(node, "array<variant>"))
    property_count = F.when(
        json_type == "object", F.size(_value(node, "map<string, variant>"))
    )
    has_duplicates = F.array_size(
        F.array_distinct(_variants_to_json(items))
    ) < F.array_size(items)
    violation_conditions = {
        "not allowed": F.to_json(node["schema"]) == "false",
        "type": ~F.arrays_overlap(actual_types, allowed_types),
        "enum": ~F.array_contains(enum_values, F.to_json(node["value"])),
        "const": F.to_json(_get_keyword(node, "const", "variant"))
        != F.to_json(node["value"]),
        "minimum": number < _get_keyword(node, "minimum", "double"),
        "maximum": number > _get_keyword(node, "maximum", "double"),
        "exclusiveMinimum": number <= _get_keyword(node, "exclusiveMinimum", "double"),
        "exclusiveMaximum": number >= _get_keyword(node, "exclusiveMaximum", "double"),
        "minLength": length < _get_keyword(node, "minLength", "long"),
        "maxLength": length > _get_keyword(node, "maxLength", "long"),
        "minItems": F.array_size(items) < _get_keyword(node, "minItems", "long"),
        "maxItems": F.array_size(items) > _get_keyword(node, "maxItems", "long"),
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
        ),
        "minProperties": property_count < _get_keyword(node, "minProperties", "long"),
        "maxProperties": property_count > _get_keyword(node, "maxProperties", "long"),
    }
    return F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            )
        )
    )


def _variants_to_json(variants: Column) -> Column:
    return F.transform(variants, lambda value: F.to_json(value))
