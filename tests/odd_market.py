"""A small market dataset in which every table has nulls, duplicates, invalid values and edge-case keys.

All symbols, companies, pages and malformed strings are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from functools import cache

import numpy as np

from tests.rows import (
    INF,
    NAN,
    at,
    make_bar,
    make_company,
    make_member_row,
    make_members_page,
    make_payment,
    make_profile,
    make_quote,
    weekdays,
)

DAYS = sorted([*weekdays("2023-01-03", 730), at("2023-07-08"), at("2024-12-29")])
SECTORS = {"Energy": "E", "Health": "H", "Software": "S"}
REGULAR_TICKER_SECTORS = {
    f"{prefix}{i}": sector for sector, prefix in SECTORS.items() for i in range(5)
}
# Keys that expose string comparison bugs. The last two sort in opposite orders by code point and in UTF-16.
EDGE_CASE_TICKERS = ["", "e0", "E0 ", "O'B", "Ｚ", "\U0001d419"]


@cache
def odd_market() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    series = _make_close_series(np.random.default_rng(7))
    return {
        "stock_bars": _make_deliveries(series, rng),
        "dividend_payments": _make_payments(series, rng),
        "company_facts": _make_companies(rng),
        "listing_pages": _make_listing_pages(),
        "price_downloads": _make_downloads(series, rng),
        "company_profiles": _make_profiles(),
        "dividend_histories": _make_dividend_histories(),
        "dividend_refetches": _make_dividend_refetches(),
    }


def _make_close_series(rng: np.random.Generator) -> dict[str, dict[datetime, float]]:
    def sample_noise(stddev: float) -> np.ndarray:
        return rng.normal(0, stddev, len(DAYS))

    def to_prices(
        log_returns: np.ndarray, initial_price: float = 50.0
    ) -> dict[datetime, float]:
        return dict(
            zip(
                DAYS,
                (initial_price * np.exp(log_returns.cumsum())).tolist(),
                strict=True,
            )
        )

    market_returns = sample_noise(0.008)
    sector_returns = {sector: sample_noise(0.012) for sector in SECTORS}
    returns = {
        ticker: market_returns + sector_returns[sector] + sample_noise(0.009)
        for ticker, sector in REGULAR_TICKER_SECTORS.items()
    }
    returns |= {
        ticker: market_returns + sample_noise(0.02)
        for ticker in (*EDGE_CASE_TICKERS, "LATE", "GONE", "SKIP")
    }
    returns |= {
        "MKTIDX": market_returns,
        "E0-B": returns["E0"] + sample_noise(0.002),
        "COPY": returns["H0"],
    }
    series = {ticker: to_prices(values) for ticker, values in returns.items()}
    return series | {
        "LATE": {
            day: close if day > at("2024-03-10") else NAN
            for day, close in series["LATE"].items()
        },
        "GONE": {
            day: close
            for day, close in series["GONE"].items()
            if day < at("2024-01-02")
        },
        "SKIP": {
            day: close for day, close in series["SKIP"].items() if day.year != 2024
        },
        "MINUS": to_prices(sample_noise(0.02), initial_price=-20.0),
        "FLAT": dict.fromkeys(DAYS, 8.0),
        "BLANK": dict.fromkeys(DAYS[:30]),
        "ONCE": {DAYS[300]: 3.0},
    }


def _make_deliveries(
    series: dict[str, dict[datetime, float]], rng: random.Random
) -> list[tuple]:
    clean_tickers = {"E0", "E0-B", "H0", "COPY", "FLAT", "S0", "S1"}
    rows = []
    for ticker, close_by_day in series.items():
        for day, close in close_by_day.items():
            fetched_at = day + timedelta(hours=22, minutes=rng.randrange(90))
            open_price = (close or 1.0) * rng.lognormvariate(0, 0.04)
            volume = rng.randrange(1_000, 3_000)
            anomaly_draw = 1 if ticker in clean_tickers else rng.random()
            if anomaly_draw < 0.01:
                continue
            if anomaly_draw < 0.02:
                close = rng.choice([None, NAN, INF, -INF, 0.0, -3.0])
            elif anomaly_draw < 0.03:
                open_price = rng.choice([None, NAN, INF, 0.0, -3.0, close])
            elif anomaly_draw < 0.05:
                volume = rng.choice([None, 0, -5, 50_000, 2**33])
            elif anomaly_draw < 0.07:
                rows.append(
                    make_bar(
                        ticker,
                        day,
                        open_price,
                        open_price=open_price,
                        fetched=fetched_at - timedelta(hours=5),
                    )
                )
            elif anomaly_draw < 0.075:
                rows.append(
                    make_bar(
                        ticker,
                        day,
                        None,
                        volume=None,
                        fetched=fetched_at + timedelta(days=60),
                    )
                )
            elif anomaly_draw < 0.076 and close:
                close *= rng.choice([100, 0.01])
            n_copies = 2 if anomaly_draw < 0.1 else 1
            rows += [
                make_bar(
                    ticker,
                    day,
                    close,
                    open_price=open_price,
                    volume=volume,
                    fetched=fetched_at,
                )
            ] * n_copies
    for refetch in range(3):
        rows += [
            make_bar("MKTIDX", day, close, fetched=f"2026-01-0{refetch + 1}")
            for day, close in series["MKTIDX"].items()
        ]
    rows.append(make_bar("S2", "2023-12-29", 61.0, fetched="2024-02-05"))
    rng.shuffle(rows)
    return rows


def _make_payments(
    series: dict[str, dict[datetime, float]], rng: random.Random
) -> list[tuple]:
    rows = []
    for symbol in (
        *(ticker for ticker in series if not ticker.endswith("4")),
        "NO-PRICES",
    ):
        for year in (2022, 2023, 2024, 2025):
            amount = rng.choice([0.1, 0.25, 0.25, 0.3, 0.4])
            months = [] if rng.random() < 0.1 else [1, 4, 7, 10]
            rows += [
                (symbol, f"{year}-{month:02}-{rng.randrange(1, 29):02}", amount)
                for month in months
            ]
    invalid_dates = [
        "",
        "2023-02-30",
        "2023-13-01",
        "2023-1-5",
        "2023-01",
        " 2023-05-05",
        "2023-05-05\n",
        "05/06/2023",
    ]
    rows += [
        ("E1", date_str, 9.0)
        for date_str in (*invalid_dates, "2023-05-05 00:00:00", "0000-01-01")
    ]
    rows += [
        ("H1", "2024-02-29", amount) for amount in (NAN, INF, 0.0, -0.05, 0.5, 0.5)
    ]
    return [
        *rows,
        *rows[:20],
        ("S4", "2023-01-03", 1.0),
        ("S4", "2024-06-01", -1.0),
        ("ONLY-NAN", "2024-01-01", NAN),
    ]


def _make_companies(rng: random.Random) -> list[tuple]:
    regular_companies = [
        make_company(
            ticker,
            sector,
            rng.choice([f"{sector} services", "Holdings"]),
            name=f"{ticker} Corp.",
            market_cap=rng.randrange(1, 4) * 10**9,
            profit=rng.uniform(-0.2, 0.4),
            listed_in=f"{sector} sector",
        )
        for ticker, sector in REGULAR_TICKER_SECTORS.items()
    ]
    return [
        *regular_companies,
        make_company("E0-B", "Energy", None, market_cap=2**62, profit=NAN),
        make_company("COPY", None, "Holdings", market_cap=0, profit=INF),
        make_company(
            "e0", "energy", "Holdings", name="Société à Zürich", market_cap=-1
        ),
        make_company("E0 ", "Energy ", "holdings", market_cap=2**62),
        make_company("", "", ""),
        make_company("Ｚ", "\U0001d419", "Ｚ", market_cap=2**62),
        make_company("\U0001d419", "Ｚ", "\U0001d419", market_cap=5),
        make_company("ONLY-NAN", "Unpaid", "Holdings"),
        make_company("FILLED", "Health sector", listed_in="Health sector"),
        make_company("SHELL"),
    ]


def _make_listing_pages() -> list[tuple]:
    broad_url, energy_url, single_member_url = (
        f"https://lists.example/{name}" for name in ("broad", "energy", "lone")
    )
    edge_case_rows = (
        make_member_row("SHORT", "Short row")
        + make_member_row(
            " <a href='/n'>NEW.A</a>\n",
            "Bits &amp; Pieces<!-- note -->",
            "&nbsp;Caf&eacute;s ",
            "",
        )
        + "<TR><TD>NEW2</TD><TD>&#78;ew &#x32;</TD><TD>Energy</TD><TD>Wind</TD><TD>1999</TD></TR>"
    )
    fetches = [
        (
            broad_url,
            "2022-12-01",
            make_members_page([*REGULAR_TICKER_SECTORS, "GONE", "GONE"]),
        ),
        (broad_url, "2023-06-01", make_members_page(["E0", "E1", "H0"])),
        (
            broad_url,
            "2023-06-01 09:00",
            make_members_page(["E0", "E2", "H0", "SKIP"], edge_case_rows),
        ),
        (broad_url, "2024-02-01 12:00", None),
        (broad_url, "2024-03-01 12:00", make_members_page([])),
        (broad_url, "2025-01-10 12:00", make_members_page(["E0"])),
        (
            broad_url,
            "2025-01-10 12:00",
            make_members_page(
                [*REGULAR_TICKER_SECTORS, "LATE", "SKIP", "GONE", "FLAT", "ONCE"],
                edge_case_rows,
            ),
        ),
        (
            energy_url,
            "2023-03-01 08:00",
            '<table class="wikitables"><tr><td>1</td></tr></table>'
            + make_members_page(["E3"]),
        ),
        (
            energy_url,
            "2024-03-01 08:00",
            make_members_page(
                ["E0", "E0.B", "E1", "E2", "Ｚ", "\U0001d419", "UNKNOWN"]
            ),
        ),
        (
            energy_url,
            "2025-03-01 08:00",
            "<html><h1>503 Service Unavailable</h1></html>",
        ),
        (single_member_url, "2024-01-01", make_members_page(["S0"])),
        (single_member_url, "2024-05-01", ""),
        (
            f"{single_member_url}/mirror-1",
            "2024-01-01",
            make_members_page(["COPY", "H1"]),
        ),
        (
            f"{single_member_url}/mirror-2",
            "2024-01-01",
            make_members_page(["H1", "COPY"]),
        ),
    ]
    return [
        (page_id, url, at(fetched_at), html)
        for page_id, (url, fetched_at, html) in enumerate(fetches)
    ]


def _make_downloads(
    series: dict[str, dict[datetime, float]], rng: random.Random
) -> list[tuple]:
    def sample_price() -> float | None:
        return (
            rng.choice([None, NAN, INF, 0.0])
            if rng.random() < 0.02
            else rng.uniform(9, 11)
        )

    first_fetch = at("2026-04-15 14:00")
    second_fetch = at("2026-04-15 15:00")
    history_days = [
        *weekdays("2022-12-28", 860)[::5],
        at("2023-01-01"),
        at("2026-04-14"),
        at("2026-04-15"),
    ]
    rows = [
        (
            9,
            first_fetch,
            day,
            [make_quote(ticker, sample_price()) for ticker in ("NEW-A", "NEW2")],
        )
        for day in history_days
    ]
    rows += [
        (
            3,
            second_fetch,
            day,
            [
                make_quote("NEW2", 1.0),
                None,
                make_quote(None, 2.0),
                make_quote("NEW2", sample_price()),
            ],
        )
        for day in DAYS[:9]
    ]
    rows += [
        (
            4,
            second_fetch,
            day,
            [make_quote("NEW2", sample_price()), make_quote("E0", series["E0"][day])],
        )
        for day in DAYS[5:12]
    ]
    restated_quotes = [
        make_quote("E2", 70.0),
        make_quote("H2", None, volume=None),
        make_quote("ONCE", 4.0),
    ]
    return [
        *rows,
        *rows[-9:],
        (5, first_fetch, at("2023-12-29"), restated_quotes),
        (6, first_fetch, DAYS[40], [make_quote("MKTIDX", series["MKTIDX"][DAYS[40]])]),
        (7, first_fetch, DAYS[0], None),
        (8, first_fetch, DAYS[0], []),
    ]


def _make_profiles() -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        "Too Many Requests",
        "[]",
        "null",
        '{"shortName": "Cut',
        '{"sector": "A"} {"sector": "B"}',
    ]
    return [
        make_profile(
            1,
            "NEW-A",
            "2026-01-01",
            shortName="First name",
            sector="Energy",
            marketCap=10,
            profitMargins=0.5,
        ),
        make_profile(
            2,
            "NEW-A",
            "2026-02-01",
            shortName="Second name",
            sector="N/A",
            industry="Tidal",
            marketCap="12",
        ),
        make_profile(3, "NEW-A", "2026-03-01", shortName="Loses the tie"),
        make_profile(
            4,
            "NEW-A",
            "2026-03-01",
            shortName="First name",
            profitMargins="12%",
            officer={"sector": "Nested"},
        ),
        make_profile(5, "NEW2", "2026-01-01"),
        make_profile(
            6,
            "E0",
            "2026-01-01",
            shortName="Zoë & Co",
            industry="Airships",
            profitMargins="Infinity",
        ),
        make_profile(
            7,
            "E1",
            "2026-01-01",
            shortName="E1 Corp.",
            Sector="Wrong case",
            sector=None,
        ),
        make_profile(
            8, "E0-B", "2026-01-01", industry="", marketCap="N/A", profitMargins="-0.08"
        ),
        make_profile(9, "COPY", "2026-01-01", industry="Holdings"),
        *(
            (20 + i, "NEW-A", at("2026-04-01"), payload)
            for i, payload in enumerate(invalid_payloads)
        ),
        (30, "FAILED", at("2026-04-01"), None),
    ]


def _make_dividend_histories() -> list[tuple]:
    boundary_times = [
        "2023-01-01 04:59:59",
        "2023-01-01 05:00",
        "2024-01-01 03:00",
        "2026-04-15 16:00",
        "2026-04-15 16:00:01",
    ]
    annual_payments = [
        make_payment(f"{year}-06-03 04:00", 0.2) for year in range(2020, 2028)
    ]
    invalid_payments = [
        None,
        make_payment(None, 1.0),
        make_payment("2024-05-01", None),
        make_payment("2024-05-01", NAN),
    ]
    return [
        (1, "NEW-A", at("2026-04-01"), annual_payments[:5]),
        (
            2,
            "NEW-A",
            at("2026-04-02"),
            [
                *annual_payments,
                *annual_payments[4:5],
                *invalid_payments,
                make_payment("2025-03-03 05:00", -0.1),
            ],
        ),
        (3, "NEW-A", at("2026-04-03"), None),
        (
            5,
            "NEW2",
            at("2026-04-01"),
            [make_payment(paid_at, 0.5) for paid_at in boundary_times],
        ),
        (4, "NEW2", at("2026-04-01"), annual_payments),
        (6, "STOPPED", at("2026-04-01"), annual_payments),
        (7, "STOPPED", at("2026-04-02"), []),
        (8, "NO-PRICES", at("2026-04-01"), annual_payments),
    ]


def _make_dividend_refetches() -> list[tuple]:
    annual_payments = [
        make_payment(f"{year}-06-03 04:00", 0.3) for year in range(2022, 2027)
    ]
    return [
        (1, "S4", at("2024-06-03 20:00"), annual_payments),
        (2, "S4", at("2026-04-14"), None),
        (
            3,
            "E0",
            at("2026-04-16"),
            [*annual_payments, make_payment("2026-04-15 04:00", 0.3)],
        ),
        (4, "H0", at("2026-04-14"), []),
        (5, "STOPPED", at("2026-04-02"), annual_payments),
    ]
