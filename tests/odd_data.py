"""Generate small test tables dominated by edge cases.

All data is synthetic, including the malformed response bodies and pages. Values are sampled from
short lists so that ties, duplicates and every combination of nulls occur within a few hundred rows.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

ORIGIN = "https://catalog.example"
MISSING = object()
NAN = float("nan")
EM_SPACE = "\N{EM SPACE}"
CLAPPER_EMOJI = "\N{CLAPPER BOARD}"

PROVIDERS = [
    ("aaa", "alfa", Decimal("20.90"), "Zeta+"),
    ("bbb", "Beta", Decimal("20.90"), None),
    ("ccc", "çedilha", Decimal("0.00"), "Grátis"),
    ("ddd", "aaa", None, "Zeta+"),
    ("ee", "eco", Decimal("25.00"), ""),
    ("fff", "foxtrote", Decimal("25.01"), "Fox"),
    ("ggg", "unlisted", Decimal("5.00"), None),
]
CODES = ["aaa", "aaa", "aaa", "bbb", "bbb", "ccc", "ddd", "ee", "fff", "zzz"]
SLUGS = ["alfa", "Beta", "beta", "aaa", "nobody"]
TITLES = [
    *(
        None,
        "",
        " ",
        "None",
        "!!!",
        "Up",
        "up",
        CLAPPER_EMOJI * 200,
        'Quote " and \\ slash',
    ),
    *("Coração Valente", "CORAÇÃO VALENTE", "Coracao Valente", "Coração  Valente!"),
    unicodedata.normalize("NFD", "Coração Valente"),
    *(
        "Брат и сестра",
        "Брат и сестры",
        "ΟΔΥΣΣΕΑΣ 2",
        "οδυσσεας 2",
        "İstanbul 1",
        "istanbul ①",
    ),
    *(f"Episódio {number}" for number in range(8, 24)),
]
PATHS = [f"/t/{number}" for number in range(24)] + ["/T/1", "/t/ç", "/" + "x" * 476]
YEARS = [None, 0, 1979, 1980, 1999, 2019, 2020, 2020, 2020, 2023, 2031]
RATINGS = [None, 1.0, 6.6, 6.9, 7.0, 7.125, 8.0, 10.0]
AGE_RATINGS = [None, "", " ", "L", "l", "12", "12 ", "18", "x" * 20]
SYNOPSES = [None, "", f"{EM_SPACE}\n", "Uma <b>viagem</b>.\r\nFim ", "palavra " * 5000]
YEAR_TEXTS = [
    None,
    "",
    "()",
    "(2016)",
    " 2016\xa0",
    "(2016-2025)",
    "( 2016)",
    "(٢٠١٦)",
    "(007)",
]
RUNTIME_TEXTS = [
    *(
        None,
        " ",
        "1h 37min",
        "\t2h\n",
        "45min",
        "1h37min",
        "1h 37 min",
        "2h min",
        "90",
        "2H",
    ),
    *("3 temporadas", "cerca de 37min", "5min ou 1h 2min", "0min"),
]
RATING_TEXTS = [
    *(
        None,
        "",
        "6.4 (5.6k)",
        f"{EM_SPACE}8.1 (1.2M) ",
        "6.2 (552)",
        "7 (32.3k)",
        "7.8",
    ),
    *(
        "6.4 (2 mil)",
        "nan (3k)",
        "6.4\xa0(3k)",
        "6.4 ()",
        "6.4 (1.234) (novo)",
        "6. (.5k)",
    ),
    *("6,4 (5k)", "5 (3k", "1e1 (1e3)", "(4.1m)", "6 ((7))"),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        '[{"data":{}}]',
        '{"data":',
        "<html>busy</html>",
    ),
    *(
        '{"data":{}} trailing',
        '{"data":{}}]',
        '{"data":{}},{}',
        '{"errors":[{"a":1}]}',
        "{}",
    ),
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    choice = random.Random(seed).choice

    def weighted_choice(typical, *edge_cases):
        return choice([typical] * 7 * len(edge_cases) + list(edge_cases))

    def make_crawl_time():
        # 02:00 on 9 March falls in the DST gap of the time zone the tests run in.
        day = datetime(2025, 3, 9, 2) + timedelta(weeks=choice([0, 0, 1, 2, 3, 5, 6]))
        return day + timedelta(
            seconds=choice([0, 0, 1, 1800, 3600, 5401, 7202, 79199, 79200])
        )

    def make_fetch_time():
        seconds = choice([0, 0, 1, 599, 600, 601, 1200, 1800, 3600, 86400])
        return datetime(2025, 3, 9, 1, 50) + timedelta(seconds=seconds)

    def make_json_node(**fields):
        obj = {key: value for key, value in fields.items() if value is not MISSING}
        return weighted_choice(obj, *[obj] * 4, None, MISSING, [], "text")

    def make_response_body(data):
        document = {} if data is MISSING else {"data": data}
        text = json.dumps(
            document, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )
        return weighted_choice(text, *MALFORMED_BODIES)

    def make_list_body():
        paths = [
            weighted_choice(choice(PATHS), "", None, 5, "/unanswered")
            for _ in range(choice([0, 3, 12]))
        ]
        edges = [
            make_json_node(
                node=make_json_node(id="n", content=make_json_node(fullPath=path))
            )
            for path in paths
        ]
        edges = weighted_choice(
            [edge for edge in edges if edge is not MISSING], None, MISSING, {}, "none"
        )
        return make_response_body(
            make_json_node(popularTitles=make_json_node(edges=edges))
        )

    def make_detail_body():
        scoring = make_json_node(
            imdbScore=weighted_choice(choice(RATINGS), "7.5", 7, MISSING),
            imdbVotes=weighted_choice(
                choice([5, 1000.9, 1001.0]), 2**31 - 0.5, 2**31, 1e30, "9", True, [1]
            ),
        )
        content = make_json_node(
            originalReleaseYear=weighted_choice(
                choice(YEARS), 2016.9, "2016", -(2**31) - 1
            ),
            runtime=weighted_choice(
                choice([None, 0, 45, 120, 150.9]), -5, -0.5, -60, "n/d", 2**40
            ),
            shortDescription=weighted_choice(
                choice(SYNOPSES[:4]), 12, {"a.b": {"": None}, "a": {"b": {}}}
            ),
            ageCertification=weighted_choice(choice(AGE_RATINGS), "x" * 21, 12),
            scoring=scoring,
            **{"odd `key`: <1>": choice([MISSING, MISSING, False, [{"hidden": 1}]])},
        )
        heading = weighted_choice(choice(TITLES), "x" * 201, 1984, MISSING)
        return make_response_body(
            make_json_node(
                urlV2=make_json_node(
                    heading1=heading, node=make_json_node(content=content)
                )
            )
        )

    def make_grid_page():
        def make_grid_item():
            path = choice(PATHS)
            href = choice(
                [path, ORIGIN + path, f"//catalog.example{path}", f"../..{path}"]
            )
            return weighted_choice(
                f'<div class="title-list-grid__item"><a href="{href}"><img src=x></a></div>',
                f"<DIV CLASS=title-list-grid__item><p><A HREF='{href}?a=1&amp;b=2#c'></A></DIV>",
                f'<div class="a title-list-grid__item"><a name=x></a><a href="{href}"></a></div>',
                f'<div class="title-list-grid__item-ad"><a href="{href}"></a></div>',
                f'<!-- <div class="title-list-grid__item"><a href="{href}"></a></div> -->',
                '<div class="title-list-grid__item"><a href="">empty</a></div>',
                '<div class="title-list-grid__item">never closed',
            )

        return weighted_choice("".join(make_grid_item() for _ in range(12)), None, "")

    def make_detail_page():
        def make_escaped_text(values):
            return (choice(values) or "").replace("<", "&lt;").replace("ç", "&#231;")

        format_detail_item = (
            '<div class="title-detail-hero-details__item{}">{}</div>'.format
        )
        parts = [
            "<script>t = '<span class=\"imdb-score\">0.0 (0)</span>'</script>",
            f'<h1 class="x title-detail-hero__details__title">{weighted_choice("", "<!---->", " <em>")}',
            weighted_choice(make_escaped_text(TITLES), "x" * 201, "1 < 2 &amp; 3"),
            f"<SPAN CLASS='release-year'>{make_escaped_text(YEAR_TEXTS)}</SPAN></h1>",
            format_detail_item(
                "",
                f'<span class="imdb-score">{weighted_choice(make_escaped_text(RATING_TEXTS), "7 (2148m)")}</span>',
            ),
            format_detail_item(
                weighted_choice("", " big"),
                f"{make_escaped_text(AGE_RATINGS)}<b><i id=age-rating-popover>?</i></b>!",
            ),
            format_detail_item(
                "",
                weighted_choice(make_escaped_text(RUNTIME_TEXTS), "1h 5min" + "!" * 44),
            ),
            f'<div id="synopsis"><h2>Sinopse</h2><div><p>{make_escaped_text(SYNOPSES)}<p>Mais<br></div></div>',
        ]
        return weighted_choice(
            "".join(parts), None, "".join(parts[:3]), "<h1>Muitos pedidos</h1>"
        )

    def make_landing_rows(count, make_fields):
        rows = [
            (1000 - 3 * index, *make_fields(), make_fetch_time())
            for index in range(count)
        ]
        return rows + [choice(rows) for _ in range(count // 8)]

    def make_run_key():
        return (
            choice([1, 2, 3]),
            choice(["aaa", "bbb", "zzz"]),
            choice(["filmes", "series"]),
        )

    def make_item_url():
        return weighted_choice(
            ORIGIN + choice(PATHS),
            None,
            "",
            ORIGIN + "/" + "x" * 477,
            f"/own/{choice(PATHS)}",
        )

    def make_listing(index):
        path = weighted_choice(choice(PATHS), "/t/0", "/t/0")
        return (
            7 * index - 20,
            weighted_choice(choice(CODES), "alfa", "AAA", "ee ", "x" * 50),
            weighted_choice(choice(["filmes", "series"]), "Filmes", ""),
            weighted_choice(TITLES[PATHS.index(path) + 9], *TITLES, f"Só aqui {index}"),
            weighted_choice(2020, *YEARS),
            choice([None, "", "2h"]),
            choice([None, -5, 0, 44, 89, 90, 120, 121]),
            weighted_choice(RATINGS[PATHS.index(path) % len(RATINGS)], *RATINGS),
            choice([None, 0, 1000, 1001, 5000, 2**31 - 1]),
            choice(AGE_RATINGS),
            weighted_choice(choice(SYNOPSES[:4]), SYNOPSES[4], None, None, None),
            weighted_choice(ORIGIN + path, None, "", f"{ORIGIN}/only/{index}"),
            weighted_choice(make_crawl_time(), None),
        )

    def make_price_row(index):
        code, slug, fee, _ = choice(
            [*PROVIDERS, *((f"n{n}", f"new-{n % 5}", 1, None) for n in range(8))]
        )
        return (
            index,
            date(2025, 3, 3)
            + timedelta(days=choice([1, 7, 8, 14, 21, 30, 40, 50, 60, 70])),
            weighted_choice(code, None, "toolong", "AAA"),
            weighted_choice(slug, None, "x" * 51, "alfa"),
            choice([fee, fee, None, Decimal("9.99")]),
        )

    return {
        "providers": PROVIDERS,
        "price_sheets": [make_price_row(index) for index in range(70)],
        "listings": [make_listing(index) for index in range(700)],
        "list_responses": make_landing_rows(
            90, lambda: (*make_run_key(), choice([0, 0, 40, 80, 200]), make_list_body())
        ),
        "detail_responses": make_landing_rows(
            400, lambda: (*make_run_key(), choice(PATHS), make_detail_body())
        ),
        "grid_pages": make_landing_rows(
            16,
            lambda: (
                choice(SLUGS),
                make_run_key()[2],
                f"{ORIGIN}/br/alfa/filmes?p=2",
                make_grid_page(),
            ),
        ),
        "detail_pages": make_landing_rows(
            160,
            lambda: (
                choice(SLUGS),
                make_run_key()[2],
                ORIGIN + choice(PATHS[2:]),
                make_detail_page(),
            ),
        ),
        "api_items": make_landing_rows(
            250,
            lambda: (
                weighted_choice(choice(CODES), None, "", "x" * 51),
                weighted_choice(make_run_key()[2], None, "", "x" * 21),
                weighted_choice(choice(TITLES[:8]), "x" * 201),
                choice([None, 2016]),
                weighted_choice(
                    choice([None, NAN, 0.0, 45.0, 120.0, 150.9]),
                    -5.0,
                    -0.5,
                    -60.0,
                    -(2.0**31) - 1,
                ),
                choice([None, NAN, 6.4]),
                weighted_choice(choice([None, NAN, 713.9]), 2.0**31 - 0.5, 2.0**31),
                weighted_choice(choice(AGE_RATINGS), "x" * 21),
                choice(SYNOPSES[:4]),
                make_item_url(),
            ),
        ),
        "html_items": make_landing_rows(
            250,
            lambda: (
                weighted_choice(choice(SLUGS), None, "", "x" * 51),
                weighted_choice(make_run_key()[2], None, "", "x" * 21),
                weighted_choice(
                    choice(TITLES[:8]),
                    "x" * 201,
                    f" {'x' * 200}\n",
                    "\N{ZERO WIDTH SPACE}Up ",
                ),
                weighted_choice(choice(YEAR_TEXTS), "(2147483648)"),
                weighted_choice(
                    choice(RUNTIME_TEXTS), "35791395h", "1h 5min" + "!" * 44
                ),
                weighted_choice(choice(RATING_TEXTS), "7 (2147.483647m)", "7 (2148m)"),
                weighted_choice(choice(AGE_RATINGS), "x" * 21),
                choice(SYNOPSES[:4]),
                make_item_url(),
            ),
        ),
    }
