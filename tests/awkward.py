"""Edge-case test data for the jobs. All rows are synthetic, and many are deliberately malformed."""

NAN, INF = float("nan"), float("inf")
MAX_ID = 999_999_999_999_999_999

RATINGS = [
    (None, None, None, None),
    (None, None, None, None),
    (None, 1, 4.0, 1_600_000_000),
    (9001, None, 4.0, 1_600_000_000),
    (9001, 1, NAN, 1_600_001_800),
    (9001, 2, INF, 1_600_003_601),
    (9001, 3, -INF, 1_600_003_601),
    (9002, 1, 4.5, None),
    (9002, 1, 3.0, None),
    (9002, 2, 5.0, None),
    (9002, 2, 1.0, -1),
    (9002, 2, 1.0, -1),
    (9002, 3, 2.0, 0),
    (9002, 5, 2.0, 253_402_300_799),
    (9002, 6, 2.0, 253_402_300_800),
    (9002, 7, 2.0, 2**63 - 1),
    (9002, 8, 2.0, -(2**63)),
    (9003, 8001, 0.0, 1_727_740_799),
    (9003, 8002, 3.0, 1_727_740_800),
    (9003, -5, -1.0, 1_727_740_800),
    (-(2**63), MAX_ID, 4.0, 1_600_000_000),
    (-(2**63), 2**63 - 1, 4.25, 1_600_000_000),
    # One user's duplicates push a pair of otherwise unrated movies over the strength threshold.
    *[(9004, 8003, 4.0, 1_650_000_000)] * 60,
    (9004, 8004, 5.0, 1_650_000_000),
    # Skewed key: one user rates every movie.
    *[
        (9005, movie_id, 3.0 + movie_id % 5 / 2, 1_700_000_000 + movie_id * 1_799)
        for movie_id in range(160)
    ],
    # Zero variance: every user gives one movie of a high-support pair the same rating.
    *[(user_id, 8005, 4.0, 1_610_000_000) for user_id in range(9100, 9160)],
    *[
        (user_id, 8006, 3.5 + user_id % 3 / 2, 1_610_000_000)
        for user_id in range(9100, 9160)
    ],
]

MOVIES = [
    (8001, None, None),
    (8002, "", ""),
    (8003, '\t"Twice, Told"  (1999) ', "Saga|Saga|| Farce|(no genres listed)"),
    (8004, "twice, TOLD (1999)", "saga"),
    (8005, "(2001)", "(no genres listed)"),
    (8006, "Line\nbreak (2001)\u2028", "Éclat|Zeal"),
    (8007, "Span (1990-1995)", "|"),
    (8008, "SPAN (1990-1995)", None),
    (8009, None, "Saga"),
    (MAX_ID, "Far Away (0007)", "Quest"),
]

MOVIE_TAGS = [
    (None, 1, "orphan", 1),
    (1, None, "orphan", 1),
    (1, 1, None, None),
    (1, 1, "   ", 1),
    (1, 1, "  Élan Vital ", None),
    (1, 1, "élan vital", 2),
    (2, 8001, "ÉLAN VITAL", 2),
    (2, 8001, "\ttabbed", 2),
    (2, 77777, "élan vital", 2),
]

FILES = {
    "rating_lines": {
        "reordered.csv": [
            ' "rating" ,timestamp,note,movieId,userId',
            "4.0,,x,1,9002",
            "4.5,,x,1,9002",
            '3,5,"a,b",2,9002,extra',
            "rating,this is a repeated header",
            'rating,"unbalanced header',
            '4,5,"x,2,9002',
            ",5,x,2,9002",
            "4.,5,x,2,9002",
            "-0.5,5,x,0002,9900",
            "4,5,x,2,1234567890123456789",
            "4,5,x,2,9002\u2028",
            "4,5,x,2,٩",
            "4,5",
            "",
        ],
        "no_rating.csv": ["userId,movieId,Rating,timestamp", "1,2,3,4"],
        "header_only.csv": ["userId,movieId,rating,timestamp"],
        "blank_header.csv": ["", "1,2,3,4", ",x"],
    },
    "movie_lines": {
        "changes.csv": [
            "title,movieId,genres",
            '"Say ""hi"", then",8001,',
            ",08002,",
            ",8009,Saga",
            "First,9000,Saga",
            "Second,9000,Saga",
            "Bad,x1,Saga",
            '"Open,9001,Saga',
        ],
        "no_genres.csv": ["movieId,title", "8008,SPAN (1990-1995)", "8007,Other"],
    },
    "people_lines": {
        "edges.csv": [
            "+1,,13,-0",
            "-2, Padded ,19,+5,extra,cells",
            '3,"Quoted",20,1',
            "4,Old,999999999,999999999",
            "4,Older,1000000000,1",
            "5,Short,12",
            "6,Empty,,1",
            "7,Space, 21,1",
            "8,Return,21,1\r",
            "9,Grown,21,1",
            ",,,",
            "",
        ]
    },
    "purchase_lines": {
        "edges.csv": [
            "07,a,999999999999.9999",
            "+7,,999999999999.9999,extra",
            "-8,b,0.1",
            "-8,b,-0.1",
            "9000,b,0",
            "9001,b,1.00001",
            "9001,b,.5",
            "9001,b,5.",
            "9001,b,1e3",
            "9001,b",
        ]
    },
}

GRAPH_LINES = [
    "",
    " \t\x0b\x0c\r",
    "900001",
    "900002 900002",
    "\t900003  900004\t900004 ",
    "900003 900004",
    "0900003 900005",
    f"{MAX_ID} 5306 173",
    "900006 1234567890123456789",
    "900006 -1",
    "900006,900007",
    "900006\xa0900007",
    # A high-degree vertex whose adjacency list spans several lines, before and after rewriting.
    *[
        "5306 " + " ".join(str(10**6 + 250 * line + n) for n in range(300))
        for line in range(5)
    ],
]

NAME_LINES = [
    '5306 "A LATER NAME"',
    "900001 Two Words",
    '900002 ""',
    '"900003"\t" Pad "ded extra',
    '900004 "Open',
    "900005",
    'x "Bad id"',
    f'{MAX_ID} "Big"',
]

GEOMETRIES = [
    None,
    "",
    "point\t(\n+1.  -.5e1 )\n",
    "POINT(007 0.50)",
    "POINT(-0 0)",
    '{"type":"Point","coordinates":[0.0,0e5]}',
    "POINT(1e400 0)",
    "POINT(1e-400 1E+2)",
    "POINT(1 2 3)",
    "POINT(1 2,3 4)",
    "POINT((1 2))",
    "POINT(1-2)",
    "POINT(1 2) x",
    "POINT(NaN 2)",
    "POINTS(1 2)",
    "POINT(180 -90)",
    "POINT(180.0001 0)",
    "MULTIPOINT(1 2,(3 4))",
    "MULTIPOINT((1 2,3 4))",
    "MULTIPOINT(1 2,)",
    "LINESTRING(1 2)",
    "LINESTRING(1 2,3 4)",
    "LINESTRING()",
    "LINESTRING(1 2 3 4)",
    "MULTILINESTRING((1 2,3 4)(5 6,7 8))",
    "MULTIPOLYGON(EMPTY)",
    "POLYGON(1 2,3 4)",
    '\n{ "bbox": [1, 2, 3, 4], "coordinates" : [ [1, 2.0], [3e0, 4] ],\n"type": "LineString" } ',
    '{"type":"point","coordinates":[1,2]}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":"[1,2]"}',
    '{"type":"Point","coordinates":[1,null]}',
    '{"type":"Point","coordinates":[1,NaN]}',
    '{"type":"Point","coordinates":[1,1e999]}',
    '{"type":"Point","coordinates":[1,2]} trailing',
    '{"type":"Point","coordinates":[1,2]},0]',
    "{'type':'Point','coordinates':[1,2]}",
    '{"type":"Polygon","coordinates":[]}',
    '{"type":"Polygon","coordinates":[[1,2]]}',
    '[{"type":"Point","coordinates":[1,2]}]',
    # A polygon with a hole, plus geometries that overlap it, lie in the hole or lie around it.
    "POLYGON((100 50,110 50,110 60,100 60,100 50),(102 52,102 58,108 58,108 52,102 52))",
    "POLYGON((104 54,106 54,106 56,104 56))",
    "POLYGON((104 54,106 54,106 56,104 56))",
    "MULTIPOLYGON(((104 54,106 54,106 56,104 56)))",
    "POLYGON((110 60,112 60,112 62,110 60))",
    "POLYGON((109 61,111 63,109 63,109 61))",
    "POLYGON((99 54.5,111 54.5,111 55.5,99 55.5,99 54.5))",
    "POLYGON((100.5 50.5,101 50.5,101 51,100.5 50.5))",
    "POLYGON((101 59))",
    "POLYGON((90 50,100 50,90 50))",
    "MULTIPOLYGON(((80 40,120 40,120 70,80 70,80 40)),((85 45,115 45,115 65,85 45)))",
    "POLYGON((130 0,134 4,134 0,130 4,130 0),(140 0,141 0,141 1,140 0))",
    *(
        f"POINT({x} {y})"
        for x in (100, 101, 102, 103, 105, 105, 121)
        for y in (50, 52, 55)
    ),
    *(f"POINT({x} {y})" for x, y in [(132, 1), (131, 2), (140.75, 0.25), (141, 0.5)]),
    "LINESTRING(" + ",".join(f"{n / 1000} {n % 7}" for n in range(20_000)) + ")",
]

_SPECIAL_CHARS_NAME = 'A "b"\\\n\x00é\U0001f3ac'

ZONES = [
    (
        MAX_ID - index,
        _SPECIAL_CHARS_NAME,
        [None, "", "stop"][index % 3],
        None,
        -MAX_ID,
        None,
        text,
    )
    for index, text in enumerate(GEOMETRIES)
]

_POINT_GEOJSON = '{"coordinates": [1.50, 2e0], "type": "Point"}'

ZONE_FILES = [
    "",
    "null",
    '{"type":"FeatureCollection"}',
    '{"type":"FeatureCollection","features":{"id":1}}',
    '{"type":"featurecollection","features":[{"id":1}]}',
    '{"type":"FeatureCollection","features":[{"id":1}]}}',
    '{"type":"FeatureCollection","features":[{"id":1},{"id":[}]}',
    '{"type":"FeatureCollection","features":[{"id":01.5}]}',
    '[{"type":"FeatureCollection","features":[{"id":1}]}]',
    '{"type":"FeatureCollection","features":[null,7,{},{"id":null}]}',
    '{"type":"FeatureCollection","features":[{"id":1.0},{"id":-3},{"id":1e2}]}',
    f"""{{"features": [
        {{"id": "0042", "geometry": {_POINT_GEOJSON}, "properties": {{"name": "overwritten"}}}},
        {{"id": 42, "geometry": null, "properties": {{
            "name": "a\\"b\\u00e9: 1.50", "kind": 5, "district": {{"x": [1.50], "y": 2.50}},
            "population": 1.0, "active": "true", "price": 1.50, "mass": 1E3, "zero": -0}}}},
        {{"id": 43, "properties": {{"population": 9223372036854775808, "name": "", "active": 1}}}},
        {{"id": 44, "properties": {{"population": -9223372036854775808, "active": false}}}},
        {{"id": 45, "properties": {{}}, "geometry": {{"type": "Point", "coordinates": [1, 2, 3]}}}},
        {{"id": 46, "properties": [1], "geometry": {{"type": "Polygon", "coordinates": []}}}},
        {{"id": " 47", "properties": {{"population": "", "kind": "after an empty number"}}}},
        {{"id": 48, "properties": {{"population": "", "kind": "after an empty number"}}}},
        {{"id": 1234567890123456789}}
    ], "type": "FeatureCollection"}}""",
]
