"""A small edge-case dataset. All people, posts and malformed lines are synthetic."""

from random import Random

from tests.helpers import (
    FLIGHT_HEADER,
    timestamp_at_minute,
    make_numbered_lines,
    make_post_line,
    make_vcf_header,
)

SAMPLES = [f"S{i:02d}" for i in range(66)] + ["007", "s lower", "Ｓ wide", "𠮷 astral"]
N_VARIANTS = 100

NAMES = [
    "朧",
    "朧鞍",
    "朧鞍暁舟",
    "鞍暁",
    "𠮷嶺",
    "Q.Xan",
    "Xan (Jr.)",
    "a|b",
    "[c]",
    "d\\E",
    "^e&&",
    "審判",
    'x,"y"',
]

MALFORMED_FEED_LINES = [
    "",
    " ",
    "null",
    "12",
    '"朧"',
    "{}",
    '{"errors":[{"text":"朧"}]}',
    '{"data":"朧"}',
    '{"data":[{"text":"朧"}]}',
    '{"data":{"text":null}}',
    '[{"data":{"text":"朧"}}]',
    "{'data':{'text':'朧'}}",
    '{"data":{"text":"朧"}} trailing',
    '{"data":{"text":"朧"}}]',
    '{"data":{"text":"朧"}},{"end_of_feed_line":true}] junk',
    '{"data":{"text":"朧"}},{"data":{"text":"朧"}}',
    '{"data":{"text":"朧"},"matching_rules":[{"id":"1"}',
    '{"data":{"text":"朧"}',
    ' {"data":{"text":""}} ',
    '{"data":{"text":"朧","id":17,"author_id":true,"created_at":"just now"},"matching_rules":"none"}',
    '{"matching_rules":{"tag":"x"},"data":{"text":"朧","author_id":"","created_at":"2024-02-30T00:00:00.000Z"}}',
    '{"data":{"text":"朧","created_at":"2024-01-01T00:10:00Z"},"matching_rules":[1,null,{"tag":5},{"tag":null}]}',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    variants, genotypes = _make_matrix(rng)
    return {
        "cohort": [(sample,) for sample in SAMPLES],
        "variants": variants,
        "genotypes": genotypes,
        "phenotypes": _make_phenotypes(rng, genotypes),
        "vcf_lines": _make_vcf_lines(rng, variants),
        "posts": _make_posts(rng),
        "person_names": [(name,) for name in [*NAMES, "朧", "", None]],
        "roster": [
            ("朧", "朧鞍"),
            ("朧鞍暁舟", "朧鞍"),
            ("朧鞍暁舟", "朧鞍"),
            ("𠮷嶺", "珀嶺"),
            ("𠮷嶺", "𠮷嶺"),
            ("Q.Xan", None),
            ("Xan (Jr.)", " Xan "),
            ("a|b ", "ab"),
            ('x,"y"', ""),
            (None, "審判"),
            ("", "nobody"),
        ],
        "post_labels": _make_labels(rng),
        "flights": _make_flights(rng),
        "flight_lines": _make_flight_lines(rng),
        "task_runs": _make_task_runs(rng),
    }


def _make_call(
    rng: Random, frequency: float, n_alternates: int, ploidy: int, depth: int
) -> tuple[list, list]:
    gt = sorted(
        rng.randint(1, n_alternates) if rng.random() < frequency else 0
        for _ in range(ploidy)
    )
    ad = [depth * gt.count(allele) // ploidy for allele in range(n_alternates + 1)]
    if rng.random() < 0.1:
        ad = rng.choice(
            [
                [9, 1],
                [3, 1],
                [1, 3],
                [1, 9],
                [8, 1],
                [0, 0],
                [7],
                [0],
                [2, 2, 1, 1, 2],
                [5, 1, 1, 1, 2],
            ]
        )
    return gt, ad


def _make_matrix(rng: Random) -> tuple[list[tuple], list[tuple]]:
    contigs = ["1", "2", "10", "22", "X", "Y", "MT", "un_1", "01", "23"]
    alleles = [("A", "G"), ("C", "T"), ("G", "T"), ("T", "C")] * 3
    alleles += [
        ("A", "AT"),
        ("GC", "G"),
        ("A", "C,AGG"),
        ("C", "*"),
        ("AC", "GT"),
        ("N", "A"),
        ("T", "A,C,G,TT"),
    ]
    infos = [
        None,
        {"af": None, "mq": 1.0},
        *({"af": af, "mq": None} for af in ([], [None], [0.01], [0.05], [0.002])),
    ]
    variants, genotypes = [], []
    for var_idx in range(N_VARIANTS):
        key = (
            contigs[var_idx // 2 % len(contigs)],
            900 + 7 * (var_idx // 2),
            *alleles[var_idx % len(alleles)],
        )
        variants.append(
            (*key, rng.choice([None, f"v{var_idx}"]), 30.0, [], rng.choice(infos))
        )
        frequencies = {3: [0] * 3, 19: [1] * 3, 20: [0.01] * 3}.get(var_idx) or [
            rng.uniform(0.1, 0.8) for _ in "abc"
        ]
        for sample_idx, sample in enumerate(SAMPLES):
            if var_idx == 5 or sample_idx == 0 or rng.random() < 0.002:
                continue
            ploidy = 1 if key[0] == "Y" or (key[0] == "X" and sample_idx % 2) else 2
            depth = {1: 2, 2: 4}.get(sample_idx) or rng.choice(
                [0, 8, 12, 20, 29, 30, 31, 900]
            )
            gt, ad = _make_call(
                rng, frequencies[sample_idx % 3], key[3].count(",") + 1, ploidy, depth
            )
            if var_idx == 21:
                gt, ad = [0, 1], [5, 5]
            if var_idx == 22:
                gt, ad = ([0, 1], [5, 5]) if sample_idx == 9 else ([0, 0], [9, 0])
            if var_idx == 6 or rng.random() < (0.2 if sample_idx == 3 else 0.003):
                gt = None
            quality = rng.randint(0, 30 + sample_idx)
            nullable_fields = (
                None if rng.random() < 0.02 else value for value in (ad, depth, quality)
            )
            genotypes.append((*key, sample, gt, *nullable_fields))
    return variants, genotypes


def _make_phenotypes(rng: Random, genotypes: list[tuple]) -> list[tuple]:
    causal_dosages = {
        row[4]: sum(row[5])
        for row in genotypes
        if row[:4] == genotypes[0][:4] and row[5]
    }
    edge_case_labels = {10: None, 11: "alda", 12: "ALDA ", 13: "ALDA ", 14: 'a\t"b"\\'}
    rows = [
        (
            sample,
            edge_case_labels.get(index, ["ALDA", "BREN", "CORU"][index % 3]),
            None if index == 15 else index % 2 == 0,
            None if index == 16 else rng.random() < 0.4,
            (
                None
                if index == 17
                else index % 3 + 6 * causal_dosages.get(sample, 0) + rng.randint(0, 3)
            ),
        )
        for index, sample in enumerate(SAMPLES)
        if index not in (18, 19)
    ]
    duplicates_and_conflicts = [
        rows[20],
        rows[20],
        (*rows[21][:4], None),
        (*rows[22][:4], 999),
    ]
    unmatched_rows = [
        (None, "ALDA", True, True, 1),
        ("", "NA", True, None, 2),
        ("NA", "", None, None, 3),
    ]
    blank_rows = [("X1", "", None, None, None), (SAMPLES[19], *[None] * 4), (None,) * 5]
    return [*rows, *duplicates_and_conflicts, *unmatched_rows, *blank_rows]


def _make_vcf_lines(rng: Random, variants: list[tuple]) -> list[tuple]:
    edge_case_values = {
        "GT": [
            "./.",
            ".",
            "./1",
            "0/9",
            "1|0",
            "1",
            "01/0",
            "0/1/1",
            "",
            "0/",
            "-1/0",
            "99999999999/0",
        ],
        "AD": [".", "3,.", "007,3", "4", "", "1,,2", "1234567890,1", "-1,2"],
        "DP": [".", "n/a", "1234567890", "+4", " 4", "04"],
        "GQ": [".", "9.5", ""],
        "FT": ["."],
    }
    infos = "AF=0.5;MQ=60 MAX_AF=0.9;KNOWN;MQ=1e1;AF=1.5e-2,. . AF=.;AF=0.2;MQ=NaN AF=x,0.3;XMQ=2 MQ=1=2".split()
    formats = ["GT:AD:DP:GQ"] * 12 + ["GT:DP:GQ:AD", "FT:GQ:AD:GT:DP", "GT:GQ"]

    def make_line(
        key: tuple, samples: list[str], format_spec: str | None = None
    ) -> str:
        format_spec = format_spec or rng.choice(formats)
        frequencies = [rng.uniform(0.1, 0.8) for _ in "abc"]
        cells = []
        for sample in samples:
            gt, ad = _make_call(
                rng,
                frequencies[SAMPLES.index(sample) % 3],
                key[3].count(",") + 1,
                2,
                12,
            )
            call = rng.choice("///|").join(map(str, gt))
            values = {"GT": call, "AD": ",".join(map(str, ad)), "DP": "12", "GQ": "40"}
            cell = [
                (
                    rng.choice(edge_case_values[name])
                    if rng.random() < 0.01
                    else values.get(name, "PASS")
                )
                for name in format_spec.split(":")
            ]
            cells.append(":".join(cell[: 2 if rng.random() < 0.01 else None]))
        site = [
            rng.choice(choices.split())
            for choices in ("v1 .", "9.5 . 1e2 1d", "PASS . q10;s50")
        ]
        return "\t".join(
            [
                key[0],
                str(key[1]),
                site[0],
                *key[2:],
                *site[1:],
                rng.choice(infos),
                format_spec,
                *cells,
            ]
        )

    shuffled = rng.sample(SAMPLES, len(SAMPLES))
    keys = [variant[:4] for variant in variants[:20]] + [
        ("3", 100 + i, "A", "G") for i in range(80)
    ]
    bad_sites = [("1", pos, "A", "G") for pos in ("0", "1e3", "", "1" * 19)] + [
        (".", 5, "A", "G"),
        ("1", 5, "", "."),
    ]
    return make_numbered_lines(
        {
            -3: make_vcf_header(SAMPLES),
            2: [
                *make_vcf_header(SAMPLES),
                *(make_line(key, SAMPLES) for key in [*keys[:70], keys[0], *bad_sites]),
                "",
                "3",
            ],
            10: [
                *make_vcf_header(shuffled),
                *(
                    make_line(key, shuffled)
                    for key in [*keys[60:], ("3", "0100", "A", "G")]
                ),
                make_line(keys[1], shuffled)[:-40],
                make_line(keys[2], shuffled) + "\t",
                make_line(("4", 1, "A", "G"), shuffled, "DP"),
                "",
            ],
        }
    )


def _make_posts(rng: Random) -> list[tuple]:
    words = [*NAMES, "がんばれ", "QxXan", "q.xan", "🔥", "a", "c", "\n", "𠮷"]
    lines = [(rng.uniform(0, 200), line) for line in MALFORMED_FEED_LINES]
    for _ in range(400):
        arrival = rng.choice(
            [rng.uniform(0, 110), rng.randint(0, 110), rng.uniform(180, 200)]
        )
        fields = {
            "id": str(rng.randint(1, 300)),
            "author_id": rng.choice(["busy", str(rng.randint(1, 400))]),
        }
        line = make_post_line(
            "".join(rng.choices(words, k=rng.randint(0, 3))),
            timestamp_at_minute(arrival - rng.choice([0, 0.1, -0.5, 10, 12, 14, 90])),
            rng.choices(["team", "match", None], k=rng.randint(0, 3)),
            **{name: value for name, value in fields.items() if rng.random() < 0.9},
        )
        lines.append((arrival, line))
    lines += [
        lines[30],
        (7, make_post_line("長" * 20_000 + "審判と朧")),
        *[(45.5, make_post_line("朧"))] * 9,
    ]
    ids = rng.sample(range(10_000), len(lines))
    return [
        (line_id, timestamp_at_minute(arrival), line)
        for line_id, (arrival, line) in zip(ids, lines)
    ]


def _make_labels(rng: Random) -> list[tuple]:
    rows = [(None, "朧"), ("", ""), ("朧", None), ("がんばれ", "not there")]
    for _ in range(300):
        person = "".join(
            rng.choices(
                rng.choice(["朧鞍暁舟𠮷嶺珀", "ペドナラゾグ"]), k=rng.randint(2, 4)
            )
        )
        template = rng.choice(
            ["{}選手ナイス", "今日は{}で決まり", "{}から朧嶺へのパス"]
        )
        rows.append(
            (template.format(person), person)
            if rng.random() < 0.6
            else ("今日は芝生で決まり", "")
        )
    return [(label_id, *row) for label_id, row in enumerate(rows, -6)]


def _make_flights(rng: Random) -> list[tuple]:
    routes = [
        ("ATL", "IAD"),
        ("IAD", "ATL"),
        ("atl", "IAD"),
        ("ATL ", "IAD"),
        ("SEA", "JFK"),
    ]
    random_rows = [
        (
            rng.choice([1, -2]),
            1011245,
            rng.choice([-5, 300, 301]),
            500,
            *rng.choice(routes),
        )
        for _ in range(60)
    ]
    match = (1011245, 0, 500, "ATL", "IAD")
    non_match = (1011245, 0, 500, "SEA", "JFK")
    files = {
        3: [match] * 4,
        4: [non_match] * 5,
        5: [match] + [non_match] * 99,
        1 << 40: [match] + [non_match] * 100,
    }
    return random_rows + [
        (file_id, *row) for file_id, rows in files.items() for row in rows
    ]


def _make_flight_lines(rng: Random) -> list[tuple]:
    good = [
        "01011245,6,602,ATL,IAD",
        "01020600,-8,369,atl,IAD",
        "02021245,301,602,ATL ,IAD",
        '1,-2147483648,0,"Q, ',
    ]
    bad = [
        "1,2",
        "1,2,3,A,B,C",
        "1,,3,A,B",
        "1,NA,3,A,B",
        "1,2,3.5,A,B",
        "1,2,3,A,",
        "+1,2,3,A,B",
        "1, 2,3,A,B",
        " ",
    ]
    return make_numbered_lines(
        {
            1: [FLIGHT_HEADER, *rng.choices(good, k=30), "", good[0]],
            2: [FLIGHT_HEADER, *good, *bad, FLIGHT_HEADER],
            3: [FLIGHT_HEADER],
            4: [
                FLIGHT_HEADER,
                "2147483648,9223372036854775808,1e3,,7",
                "000000000000000000000001,1,.5,,8",
            ],
        }
    )


def _make_task_runs(rng: Random) -> list[tuple]:
    values = [None, -3, -2, 0, 1, 2, 99, 100, -(1 << 31)]
    rows = [
        (rng.randint(-5, 60), timestamp_at_minute(attempt), rng.choice(values))
        for attempt in range(150)
    ]
    return rows + rows[:10]
