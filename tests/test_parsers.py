"""Fuzz the parsers against pure-Python reference implementations using random or corrupted text."""

import json
import random
import re
from reelkin.plans.zone_exchange import geometry_to_geojson
from reelkin.sources.geojson import parse_collections
from tests import awkward, brute_force
from tests.support import rows_of, make_tables

WHITE_SPACE = " \t\n\x0b\x0c\r"
PADDING = "".join(map(chr, range(0x21)))


def random_lines(alphabet, count=3_000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def corrupt_texts(texts, count=6_000):
    """Yield random samples of the texts with up to one character inserted, replaced or deleted."""
    rng = random.Random(0)
    for text in rng.choices(texts, k=count):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice([*'()[]{},:" \n.-+e0\\', "", "", "7"])
        yield text[:position] + replacement + text[position + rng.randrange(2) :]


def split_outside_quotes(line, separators):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character in separators and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return fields


def clean_field(field):
    return field.replace('"', "").strip(PADDING)


def is_id(token):
    return re.fullmatch("[0-9]{1,18}", token)


def test_geometry_parser_matches_reference(spark):
    valid_texts = [
        text
        for text in awkward.GEOMETRIES
        if brute_force.geometry(text) and len(text) < 200
    ]
    geometries = [
        dict(zip(["type", "coordinates"], brute_force.geometry(text)))
        for text in valid_texts
    ]
    texts = list(
        corrupt_texts(valid_texts + [json.dumps(geometry) for geometry in geometries])
    )
    zones = [
        (zone_id, None, None, None, None, None, text)
        for zone_id, text in enumerate(texts)
    ]
    for row in geometry_to_geojson(spark, make_tables(spark, zones=zones)).collect():
        expected = brute_force.geometry(texts[row.id])
        actual = row.geometry and tuple(json.loads(row.geometry).values())
        assert actual == expected, texts[row.id]
        assert row.coordinates == (
            expected and brute_force.normalize_coordinate_depth(*expected)
        ), texts[row.id]


def test_feature_collection_detection_matches_reference(spark):
    feature = {
        "id": 1,
        "properties": {"a": 1.5, "b": 'x"y', "c": None},
        "geometry": {"z": [-0.5]},
    }
    texts = list(
        corrupt_texts(
            [json.dumps({"type": "FeatureCollection", "features": [feature]})]
        )
    )
    for row in parse_collections(
        make_tables(spark, zone_files=texts)["zone_files"]
    ).collect():
        parsed = brute_force.parse_strict_json(row.document)
        expected = (
            isinstance(parsed, dict) and parsed.get("type") == "FeatureCollection"
        )
        assert row.is_collection == expected, row.document
