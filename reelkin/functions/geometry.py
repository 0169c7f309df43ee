"""WKT and GeoJSON geometry parsing, and GeoJSON serialisation.

Nesting depth varies by geometry type, so a geometry is stored as two strings: its GeoJSON type
and its coordinates as JSON. ``parse_coordinates`` converts these to fixed-depth numeric arrays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.binding import let
from reelkin.functions.json_text import parse_object
from reelkin.functions.text import fully_matches

# Nesting depth of the coordinate arrays for each GeoJSON type (RFC 7946).
NESTING_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
LINE_TYPES = ("LineString", "MultiLineString")
AREA_TYPES = ("Polygon", "MultiPolygon")

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_WKT_POSITION = rf"{_NUMBER}\s++{_NUMBER}"


def _wkt_list_pattern(element: str) -> str:
    return rf"\((?:\s*+{element}\s*+(?:,(?!\s*+\))|(?=\))))++\)"


def _wkt_pattern(name: str) -> str:
    point_pattern = rf"\(\s*+{_WKT_POSITION}\s*+\)"
    overrides = {
        "Point": point_pattern,
        "MultiPoint": f"(?:{point_pattern}|{_WKT_POSITION})",
    }
    body = overrides.get(name, _WKT_POSITION)
    for _ in range(NESTING_DEPTHS[name] - 1):
        body = _wkt_list_pattern(body)
    return rf"\s*+(?i:{name})\s*+{body}\s*+"


def _json_pattern(name: str) -> str:
    body = rf"\[{_NUMBER},{_NUMBER}\]"
    for _ in range(NESTING_DEPTHS[name] - 1):
        body = rf"\[(?:{body},?+)++\]"
    return f"{name}:{body}"


def _lookup(key: Column, mapping: dict) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _geometry_struct(name: Column, coordinates: Column) -> Column:
    return F.struct(name.alias("geometry_type"), coordinates.alias("coordinates"))


def _from_wkt(text: Column) -> Column:
    keyword = F.lower(F.regexp_extract(text, "[A-Za-z]++", 0))
    name = _lookup(
        keyword, {type_name.lower(): type_name for type_name in NESTING_DEPTHS}
    )
    body = F.substr(text, F.instr(text, "("))
    without_parens = F.translate(body, "()", "")
    body = (
        F.when(keyword == "point", without_parens)
        .when(keyword == "multipoint", F.concat(F.lit("["), without_parens, F.lit("]")))
        .otherwise(
            F.replace(F.replace(body, F.lit("("), F.lit("[")), F.lit(")"), F.lit("]"))
        )
    )
    xy_pairs = F.regexp_replace(body, r"([^\s,\[\]]++)\s++([^\s,\[\]]++)", "[$1,$2]")
    # JSON forbids leading plus signs and zeros, and needs a digit on each side of a decimal point.
    normalised = F.regexp_replace(xy_pairs, r"[\s+]++|\.(?!\d)|(?<![\d.])0+(?=\d)", "")
    coordinates = F.regexp_replace(normalised, r"\.(?<!\d\.)", "0.")
    well_formed = fully_matches(text, "|".join(map(_wkt_pattern, NESTING_DEPTHS)))
    return F.when(well_formed, _geometry_struct(name, coordinates))


def _from_geojson(text: Column) -> Column:
    def validate_geometry(fields: Column) -> Column:
        type_and_coords = F.concat(fields["type"], F.lit(":"), fields["coordinates"])
        well_formed = fully_matches(
            type_and_coords, "|".join(map(_json_pattern, NESTING_DEPTHS))
        )
        return F.when(
            well_formed, _geometry_struct(fields["type"], fields["coordinates"])
        )

    fields = parse_object(text, "type string, coordinates string")
    has_array = text.rlike(r'"coordinates"\s*+:\s*+\[')
    return F.when(has_array, let(fields, validate_geometry))


def parse_geometry(text: Column) -> Column:
    """Parse text into a struct of ``geometry_type`` and ``coordinates``, or null if invalid.

    Accepts well-formed, non-empty, 2D WKT or GeoJSON with a type in ``NESTING_DEPTHS`` and finite
    coordinates. Does not close rings, change winding order or round coordinates.
    """

    def null_if_infinite(geometry: Column) -> Column:
        numbers = F.regexp_extract_all(geometry["coordinates"], F.lit(r"[^\[\],]++"), 0)
        has_overflow = geometry["coordinates"].rlike(r"[eE]|\d{300}") & F.exists(
            numbers, lambda number: F.abs(number.try_cast("double")) == float("inf")
        )
        return F.when(~has_overflow, geometry)

    parsed = F.when(text.rlike(r"\A\s*+\{"), _from_geojson(text)).otherwise(
        _from_wkt(text)
    )
    return let(parsed, null_if_infinite)


def to_geojson(name: Column, coordinates: Column) -> Column:
    """Serialise a geometry as a GeoJSON string."""
    return F.concat(
        F.lit('{"type":"'), name, F.lit('","coordinates":'), coordinates, F.lit("}")
    )


def parse_coordinates(name: Column, coordinates: Column) -> Column:
    """Parse coordinates into a four-level numeric array: parts, rings, positions, x and y."""
    pad_depth = max(NESTING_DEPTHS.values()) - _lookup(name, NESTING_DEPTHS)
    wrapped = F.concat(
        F.repeat(F.lit("["), pad_depth), coordinates, F.repeat(F.lit("]"), pad_depth)
    )
    return F.from_json(wrapped, "array<array<array<array<double>>>>")


def position_count(coordinates: Column) -> Column:
    """Count the positions in a JSON coordinates string, which must not contain whitespace."""
    return F.regexp_count(coordinates, F.lit(r"\[-?\d"))
