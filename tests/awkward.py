"""Small test exports covering the data quality issues the source allows. All data, even malformed text, is synthetic."""

from datetime import date, timedelta
from random import Random

from tests.support import at_hour, make_exchange_rate

_EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Zoë",
    "NA",
    "\t",
    "x" * 3000,
]
_MALFORMED_DATES = [
    "2/30/2021",
    "13/1/2020",
    "2021-1-5",
    "1/5/20",
    "soon",
    "00/00/0000",
    " ",
]


def generate_edge_case_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate every export and feed, with nulls in all columns, duplicate rows, duplicate keys and key skew."""
    rng = Random(seed)
    sales = [
        line
        for order_number in range(1, 601)
        for line in _random_order_lines(rng, order_number)
    ]
    customer_updates = _inject_nulls_and_duplicates(
        rng, [_random_customer(rng, rng.randint(70, 110)) for _ in range(60)]
    )
    return {
        "sales": _inject_nulls_and_duplicates(rng, sales),
        "products": _inject_nulls_and_duplicates(
            rng, [_random_product(rng, key) for key in [*range(1, 31), 2, 2, 3]]
        ),
        "customers": _inject_nulls_and_duplicates(
            rng, [_random_customer(rng, key) for key in [*range(1, 91), 1, 5, 5]]
        ),
        "stores": _inject_nulls_and_duplicates(
            rng, [_random_store(rng, key) for key in [*range(8), 0, 3]]
        ),
        "exchange_rates": _inject_nulls_and_duplicates(
            rng, [_rate(rng) for _ in range(400)]
        ),
        "sales_feed": _generate_feed(
            rng, [_random_correction(rng, sales) for _ in range(250)]
        ),
        "customer_feed": _generate_feed(rng, customer_updates),
    }


def _format_date_randomly(rng: Random, day: date) -> str:
    return rng.choice(
        [
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
            day.isoformat(),
            f" {day:%m/%d/%Y} ",
        ]
    )


def _random_date(rng: Random) -> date:
    """Return a random date. A third fall within a few weeks so that daily metrics cover consecutive days."""
    offset = rng.randint(1200, 1230) if rng.random() < 0.33 else rng.randint(0, 1826)
    return date(2020, 1, 1) + timedelta(offset)


def _random_skewed_key(rng: Random, hot_key: int, max_key: int) -> int:
    return hot_key if rng.random() < 0.33 else rng.randint(0, max_key)


def _random_order_lines(rng: Random, order_number: int) -> list[dict]:
    order_date = _random_date(rng)
    order_header = {
        "order_number": 1 if rng.random() < 0.2 else order_number,
        "customer_key": _random_skewed_key(rng, 1, 99),
        "store_key": _random_skewed_key(rng, 0, 8),
        "currency_code": rng.choice(["USD", "VRN", "VRN", "TRW", "usd", "VRN "]),
    }
    return [
        order_header
        | {
            "line_item": line_item,
            "order_date": _format_date_randomly(rng, order_date),
            "delivery_date": rng.choice(
                [
                    None,
                    "  ",
                    _format_date_randomly(
                        rng, order_date + timedelta(rng.randint(-2, 40))
                    ),
                ]
            ),
            "product_key": _random_skewed_key(rng, 2, rng.choice([5, 32])),
            "quantity": rng.choice([-2, 0, 1, 1, 2, 3, 12]),
        }
        for line_item in range(1, rng.randint(2, 7))
    ]


def _random_product(rng: Random, key: int) -> dict:
    amounts = [
        "$1,299.50 ",
        "-$4.50",
        "$-12.00",
        " $ 25.505",
        "0",
        "7",
        "$7.00",
        "+3.10",
        " ",
    ]
    return {
        "product_key": key,
        "product_name": rng.choice(
            ["Kettle", "kettle", "Lamp", "Ⅷ", "𝔘nit", "￦on", *_EDGE_CASE_STRINGS]
        ),
        "brand": rng.choice(["Acme", "Bolt"]),
        "color": rng.choice(["Red", "Sand"]),
        "unit_cost_usd": rng.choice(amounts),
        "unit_price_usd": rng.choice(amounts),
        "subcategory_key": rng.randint(1, 4),
        "category_key": rng.randint(1, 2),
        "category": rng.choice(["Sound", "Sound", "sound ", "Garden"]),
    }


def _random_customer(rng: Random, key: int) -> dict:
    birthdays = [
        "7/3/1979",
        "1979-07-03",
        "1/1/1900",
        "12/31/9999",
        "2/29/2000",
        "6/1/2022",
        *_MALFORMED_DATES,
    ]
    return {
        "customer_key": key,
        "name": rng.choice(
            [
                "Ann Lee",
                "ann  lee",
                "Bo Ek",
                f"Person {key}",
                f"Person {key}",
                *_EDGE_CASE_STRINGS,
            ]
        ),
        "gender": rng.choice(["Female", "F", "male"]),
        "birthday": rng.choice(birthdays),
        "state_code": rng.choice(["NA", " ", "TK"]),
        "zip_code": rng.choice(
            [
                "01234",
                "K1A 0B1",
                "k1a0b1",
                "\xa0",
                "\t",
                "123\n",
                "12²",
                f"{key:05}",
                f"{key}",
            ]
        ),
        "country": rng.choice(["North", "Süd"]),
    }


def _random_store(rng: Random, key: int) -> dict:
    return {
        "store_key": key,
        "country": (
            "Online" if key == 0 else rng.choice(["North", "North", "NORTH", None])
        ),
        "state": "Online" if key == 0 else rng.choice(["Hill", "online", None]),
        "square_meters": rng.choice([0.0, -40.0, 12.5, 12.5, 80.0, float("nan")]),
        "open_date": rng.choice(["1/1/2025", "1/2/2025", "2010-05-06", "never"]),
    }


def _rate(rng: Random) -> dict:
    rate_date = (
        rng.choice(_MALFORMED_DATES)
        if rng.random() < 0.03
        else _format_date_randomly(rng, _random_date(rng))
    )
    return make_exchange_rate(
        rate_date,
        rng.choice(["USD", "VRN", "usd"]),
        rng.choice(["1", "0.932401", "9.4", "0", "-0.7"]),
    )


def _random_correction(rng: Random, sales: list[dict]) -> dict:
    line = rng.choice(sales) | {
        "order_number": rng.choice([None, 1, 2, 3, 700, 701, rng.randint(1, 650)])
    }
    if rng.random() < 0.15:
        line[rng.choice(["order_date", "delivery_date"])] = rng.choice(_MALFORMED_DATES)
    return _inject_nulls(rng, line) | {"cancelled": rng.random() < 0.2}


def _generate_feed(rng: Random, payloads: list[dict]) -> list[dict]:
    messages = [
        payload
        | {"message_id": message_id, "sent_at": at_hour(rng.randint(0, 40) * 1.7)}
        for message_id, payload in enumerate(payloads)
    ]
    return messages + rng.choices(messages, k=len(messages) // 5)


def _inject_nulls(rng: Random, record: dict) -> dict:
    return {
        name: None if rng.random() < 0.03 else value for name, value in record.items()
    }


def _inject_nulls_and_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    with_nulls = [_inject_nulls(rng, record) for record in records]
    return [*with_nulls, *rng.choices(with_nulls, k=len(with_nulls) // 10 + 1), {}, {}]
