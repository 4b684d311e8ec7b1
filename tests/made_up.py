"""Small input tables with known structure and many edge-case rows. All values and text are synthetic test data."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from eigenmill.sources.schemas import WINE_FEATURES

FIRST_ID = 2**33
WORDS = [
    prefix + suffix
    for prefix in ("ba", "ko", "mé", "tü", "한", "ri", "zo", "lu")
    for suffix in "abcdefgh7"
]


def write_all(folder) -> str:
    builders = (
        wine_samples,
        wine_spectra,
        lab_feed,
        car_listings,
        patient_exams,
        inbox_messages,
        blog_posts,
    )
    for build in (*builders, shop_products, shop_purchases, access_log, lineitem):
        pq.write_table(
            build(np.random.default_rng(7)), folder / f"{build.__name__}.parquet"
        )
    return str(folder)


def wine_samples(random, n=700):
    centroids = random.normal(size=(4, 11)) * 1.5
    latent = (
        centroids[random.integers(0, 4, n)]
        + random.normal(size=(n, 5)) @ random.normal(size=(5, 11)) * 0.4
    )
    values = np.round(latent + random.normal(size=(n, 11)) * 0.3, 2)
    quality = np.clip(np.round(6 + values[:, 0] / 2 + random.normal(size=n) / 2), 3, 9)
    values[-40:] = values[0]
    values = values * [1, 0.1, 0.1, 3, 0.01, 8, 30, 0.001, 0.1, 0.1, 1] + [
        8,
        1,
        1,
        20,
        0.1,
        50,
        200,
        0.996,
        3.3,
        1,
        10,
    ]
    values[[5, 6, 7, 8], [0, 5, 8, 10]] = np.nan, np.inf, -np.inf, np.nan
    values[9, [0, 8]] = np.nan, 15
    return pa.table(
        {
            "sample_id": _random_ids(random, n),
            "winery_id": _gaps(
                random,
                random.choice(8, n, p=[0.4, 0.2, 0.15, 0.1, 0.1, 0.03, 0.015, 0.005]),
            ),
            "tested_at": _random_timestamps(random, n, days=200),
            **{
                name: _gaps(random, column, share=0.004)
                for name, column in zip(WINE_FEATURES, values.T)
            },
            "quality": _gaps(random, quality.astype(np.int32)),
        }
    )


def wine_spectra(random, n=200):
    known_ids = wine_samples(np.random.default_rng(7))["sample_id"].to_numpy()
    basis = np.cos(
        np.outer(np.arange(1, 13), np.linspace(0, 3, 128)) + random.normal(size=(12, 1))
    )
    coefficients = random.normal(size=(n, 12)) * 0.75 ** np.arange(12)
    scans = (coefficients @ basis + random.normal(size=(n, 128)) / 50).tolist()
    scans[:6] = (
        None,
        [],
        scans[2][:50],
        [*scans[3], 0.5],
        [None, *scans[4][1:]],
        [*scans[5][1:], np.nan],
    )
    sample_ids = np.where(
        random.random(n) < 0.3,
        known_ids[0],
        random.choice([*known_ids[:80], 1, 2, 3], n),
    )
    absorbance = pa.array(scans, pa.list_(pa.float32()))
    return pa.table(
        {
            "scan_id": _random_ids(random, n),
            "sample_id": _gaps(random, sample_ids),
            "absorbance": absorbance,
        }
    )


def lab_feed(random):
    def make_line(sample_id):
        return ",".join(
            [
                str(sample_id),
                *(f"{value:.2f}" for value in random.normal(3, 2, 11)),
                "5",
            ]
        )

    valid_line = make_line(900)
    header = (
        "sample id,"
        + ",".join(name.replace("_", " ") for name in WINE_FEATURES)
        + ",quality"
    )
    # Synthetic lines, intentionally malformed for testing.
    malformed_lines = [
        *(None, "", "   ", header, " sample id ", "sample id;x"),
        *(
            valid_line.replace(",", ";"),
            valid_line.replace(",", " , ") + " ",
            valid_line + ",1",
            valid_line[:30],
        ),
        *(
            valid_line + "\r",
            valid_line + "\n",
            f"{valid_line}\n{valid_line}",
            "\ufeff" + valid_line,
            "\t" + valid_line,
        ),
        *(
            valid_line.replace("900", sample_id)
            for sample_id in ("９００", "1" * 19, "")
        ),
        *(
            str(901 + i) + f",{value}" * 11 + ","
            for i, value in enumerate(["1e3", "1.", "NaN", "", "-007"])
        ),
    ]
    lines = [
        *(make_line(sample_id) for sample_id in random.integers(0, 40, 80)),
        *malformed_lines,
    ]
    upload_ids = random.integers(0, 6, len(lines))
    table = {
        "line_id": FIRST_ID + np.arange(len(lines)),
        "upload_id": upload_ids,
        "exported_at": _random_timestamps(random, 6, days=90).take(upload_ids),
        "raw_line": lines,
    }
    return _with_duplicates(random, pa.table(table))


def car_listings(random, n=900):
    age = random.integers(0, 240, n)
    power = random.integers(40, 200, n)
    brand = random.integers(0, 5, n)
    mileage = np.round(age * random.lognormal(7, 0.5, n), -3)
    price = np.exp(
        10 - np.sqrt(age) / 8 + power / 150 + brand / 5 + random.normal(size=n) / 5
    )
    numeric_columns = {
        "age_months": age,
        "mileage_km": np.where(
            random.random(n) < 0.03, random.choice([-1, 999_999], n), mileage
        ),
        "engine_cc": np.where(
            random.random(n) < 0.1, 0, power * 12 + random.integers(0, 500, n)
        ),
        "power_kw": power,
        "owners": 1 + age // 80 + random.integers(0, 2, n),
        "photos": random.integers(0, 21, n),
        "price": np.where(random.random(n) < 0.02, random.choice([-1, -2], n), price),
    }
    numeric_columns["price"][3] = 0
    for values in list(numeric_columns.values())[:4]:
        values[-60:] = values[0]
    grades = [
        "poor",
        "Fair",
        " good ",
        "very good",
        "very  good",
        "EXCELLENT",
        "not rated",
        "",
    ]
    models = ["alto", " Alto ", "", " ", "Écu", "한차", *(f"m{i}" for i in range(60))]
    table = {
        "listing_id": _random_ids(random, n),
        "dealer_id": _gaps(random, random.integers(0, 30, n)),
        "listed_at": _random_timestamps(random, 300, days=300).take(
            random.integers(0, 300, n)
        ),
        "brand": _gaps(
            random, np.array(["Zed", "alpha", "Alpha", "Éclair", "O'Hare ${x}"])[brand]
        ),
        "model_name": _gaps(
            random, np.where(random.random(n) < 0.3, "alto", random.choice(models, n))
        ),
        "fuel": _gaps(
            random, random.choice(["petrol", "Petrol", "diesel", "l.p.g"], n)
        ),
        "gearbox": _gaps(
            random, random.choice(["manual", "automatic"], n, p=[0.7, 0.3])
        ),
        "condition_grade": _gaps(random, random.choice(grades, n)),
        **{
            name: _gaps(random, values.astype(np.int32), share=0.01)
            for name, values in numeric_columns.items()
        },
    }
    return _with_duplicates(random, pa.table(table))


def patient_exams(random, n=400):
    age = random.integers(18, 90, n, dtype=np.int32)
    glucose = random.integers(70, 200, n, dtype=np.int32)
    columns = {
        "age_years": age,
        "sex": random.choice(["f", "m", "x"], n),
        "smoker": random.random(n) < 0.3,
        "bmi": np.where(random.random(n) < 0.05, np.nan, random.normal(26, 4, n)),
        "systolic_bp": random.choice(
            np.array([0, 110, 120, 140, 160], dtype=np.int32), n
        ),
        "glucose": glucose,
        "cholesterol": random.integers(100, 300, n, dtype=np.int32),
        "resting_pulse": random.integers(50, 100, n, dtype=np.int32),
        "diseased": age + glucose + random.normal(0, 10, n) > 220,
    }
    return pa.table(
        {
            "exam_id": _random_ids(random, n),
            **{name: _gaps(random, x) for name, x in columns.items()},
        }
    )


def inbox_messages(random, n=200):
    spam_labels = random.random(n) < 0.3
    bodies = _with_edge_case_texts(
        [
            _random_text(random, WORDS[:30] if is_spam else WORDS[20:], 12)
            for is_spam in spam_labels
        ]
    )
    table = {
        "message_id": _random_ids(random, n),
        "sent_at": _random_timestamps(random, n, 30),
        "body": bodies,
    }
    return _with_duplicates(
        random, pa.table({**table, "is_spam": _gaps(random, spam_labels, share=0.2)})
    )


def blog_posts(random, n=120):
    topics = [[*WORDS[start : start + 10], *WORDS[60:]] for start in range(0, 60, 10)]
    bodies = _with_edge_case_texts(
        [_random_text(random, topics[topic], 60) for topic in random.integers(0, 6, n)]
    )
    return _with_duplicates(
        random, pa.table({"post_id": _random_ids(random, n), "body": bodies})
    )


def shop_products(random):
    categories = ["red", "Red", "white", "rosé", "port", "unsold", None]
    return pa.table(
        {
            "product_id": np.arange(7),
            "product_name": list("abcdefg"),
            "category": categories,
        }
    )


def shop_purchases(random, n=900):
    shopper_ids = np.where(random.random(n) < 0.3, 0, random.integers(0, 80, n))
    table = {
        "purchase_id": _random_ids(random, n),
        "shopper_id": _gaps(random, shopper_ids),
        "product_id": np.where(
            random.random(n) < 0.7,
            shopper_ids % 5,
            random.choice([0, 1, 2, 3, 4, 6, 99], n),
        ),
        "quantity": _gaps(random, random.integers(-1, 6, n, dtype=np.int32)),
    }
    return _with_duplicates(random, pa.table(table))


def access_log(random, n=2500):
    visitor_ids = np.where(random.random(n) < 0.3, 0, random.integers(0, 150, n))
    status = np.where(
        visitor_ids == 0,
        random.choice([200, 404], n),
        random.choice([200, 399, 400], n, p=[0.8, 0.1, 0.1]),
    )
    table = {
        "request_id": _random_ids(random, n),
        "visitor_id": _gaps(random, visitor_ids),
        "requested_at": _random_timestamps(random, n, days=2),
        "http_method": pa.nulls(n, pa.string()),
        "url_path": _gaps(
            random,
            random.choice(
                ["/", "/a", "/A", "/a?x=1", "/" + "x" * 4000, "/" + "x" * 4001], n
            ),
        ),
        "status_code": _gaps(random, status.astype(np.int32)),
        "bytes_sent": _gaps(
            random,
            random.choice(
                [-5, 0, 900, 20_000, 2**33], n, p=[0.05, 0.1, 0.5, 0.345, 0.005]
            ),
        ),
        "user_agent": _gaps(random, random.choice(["one", "two"], n)),
    }
    return _with_duplicates(random, pa.table(table))


def lineitem(random, n=1200):
    columns = {
        "l_quantity": np.where(
            random.random(n) < 0.01, np.inf, random.integers(1, 50, n)
        ),
        "l_extendedprice": np.round(random.uniform(900, 90_000, n), 2),
        "l_discount": random.integers(0, 11, n) / 100,
        "l_tax": np.where(
            random.random(n) < 0.01, np.nan, random.integers(0, 9, n) / 100
        ),
        "l_returnflag": random.choice(["R", "r", "A", "N"], n),
    }
    table = {
        "l_orderkey": random.integers(0, 300, n),
        **{name: _gaps(random, x) for name, x in columns.items()},
    }
    return _with_duplicates(random, pa.table(table))


def _random_ids(random, n):
    """Return shuffled unique IDs, most outside the 32-bit range and a few negative."""
    return random.permutation(
        np.append(
            FIRST_ID + random.choice(3 * n, n - 5, replace=False), -np.arange(2, 7)
        )
    )


def _random_timestamps(random, n, days):
    start = datetime(2024, 3, 9, 12)
    return pa.array(
        [start + timedelta(days=offset) for offset in random.uniform(0, days, n)],
        pa.timestamp("us"),
    )


def _gaps(random, values, share=0.04):
    return pa.array(values, mask=random.random(len(values)) < share)


def _with_duplicates(random, table):
    duplicate_indices = [*random.integers(0, len(table), len(table) // 20), *[11] * 15]
    return table.take(
        random.permutation(np.append(np.arange(len(table)), duplicate_indices))
    )


def _random_text(random, vocabulary, length):
    words = random.choice(vocabulary, random.integers(length // 2, length))
    return "".join(
        (word.upper() if random.random() < 0.1 else word)
        + random.choice([" ", " ", " ", " ", ", ", ". ", "\t", "!\n"])
        for word in words
    )


def _with_edge_case_texts(bodies):
    long_text = " ".join([*WORDS[60:] * 500, "finale", "finale"])
    return [
        None,
        "",
        " 🙂 …",
        "onlyhere",
        long_text,
        bodies[9],
        bodies[9].upper().replace(" ", "  "),
        *bodies[7:],
    ]
