"""Edge-case test inputs. All applicants, amounts and malformed text are synthetic."""

import json
import math
import random

TYPES = [
    "Car",
    "car",
    "Car ",
    "",
    "Prêt, (a.b)",
    'say "hi"',
    "100%s",
    "`x`",
    "￮",
    "😀",
    None,
]
DATES = [
    *(
        "2020-01-31",
        "2020-02-29",
        "2019-12-31",
        "2020-04-01",
        "2018-06-30",
        "2020-11-08",
    )
    * 3,
    *(
        "2021-01-01",
        "2021-01-02",
        "2020-12-03",
        "2020-12-02",
        "2020-01-03",
        "2020-01-02",
    )
    * 2,
    *(None,) * 6,
    *("2019-02-30", "2018-7-4", "", "2020-01-01 ", "2020-01-01\n", "2020"),
]
HISTORIES = [
    *(
        "000",
        "000000000",
        "000030060",
        "01502",
        "0000",
        "100000001",
        "029089090",
        "",
        None,
    )
    * 4,
    "000007" * 400,
    *("XXX", "-01", "000 ", "00０", "000\n"),
]
AMOUNTS = [0.0, -0.0, 0.0, 0.0, 0.5, 1.0, 2.0, 999.9999999999999, 1e3, 1e9, -5.25, None]
NON_FINITE = [math.nan, math.inf, -math.inf]


def account(row_id: int, uid: str | None = "A", **overrides) -> dict:
    """Build an account record from valid defaults and the given field overrides."""
    defaults = {
        "credit_type": "Car",
        "loan_amount": 100.0,
        "amount_overdue": 0.0,
        "open_date": "2020-01-01",
        "closed_date": None,
        "payment_hist_string": "000",
    }
    return {"row_id": row_id, "uid": uid} | defaults | overrides


def make_delivered_file(file_id: int, kind: str, body: str | None, **overrides) -> dict:
    name = f"{kind}_{file_id:03d}.{'csv' if kind == 'flags' else 'json'}"
    file = {
        "file_id": file_id,
        "split": "train",
        "kind": kind,
        "file_name": name,
        "body": body,
    }
    return file | overrides


def files() -> list[dict]:
    first = account(0, "A ", credit_type='Prêt, "x"\n', payment_hist_string="00001402")
    second = {
        "desk": {"uid": [1, {}]},
        "UID": "no",
        "uid": "",
        "loan_amount": 7,
        "open_date": None,
    }
    rejected = account(0, None, open_date="2019-02-30")
    enquiry = {
        "enquiry_amt": 2**40,
        "enquiry_date": "n/a",
        "uid": "B",
        "loan_amount": "unknown",
    }
    flat = json.dumps([first, second, rejected, first, {}])
    json_bodies = [
        flat,
        json.dumps(
            [[], [first, second], [], [rejected, first, {}]],
            indent=2,
            ensure_ascii=False,
        ),
        f" \r\n{flat}\n",
        *("[]", "[[]]", "[ [ ] , [ ] ]"),
        *(None, "", " ", "null", "[null]", "[[null]]", "[1]", '"[]"'),
        *(
            "[[{}], null]",
            "[[{}], {}]",
            "[{}, [{}]]",
            "[[[{}]]]",
            '[""]',
            '[[], ""]',
            '""',
        ),
        *("[{},]", "[{'uid': 'A'}]", '{"error": "timed out"}', json.dumps(first)),
        *(
            flat[:-1],
            flat[:60],
            flat + flat,
            flat + "]",
            flat + "x",
            flat + "}",
            f"{flat},{flat}",
        ),
    ]
    csv_bodies = [
        ",uid,NAME_CONTRACT_TYPE,TARGET\n0,A,Term loans,0\n\n1,B,Revolving loans,1.0\n1,B,x,1\n",
        'TARGET,"uid",NAME_CONTRACT_TYPE\r\n0.0, A ,"a, ""b"""\r\n\r\n2,"",\r\n"1",C,é,surplus',
        "uid,TARGET\nshort\n,\n \nback\\slash,1 \n#D,1",
        *(
            "uid",
            "uid\n",
            "0,A,Term loans,0\n",
            "\nuid\nA",
            "UID\nA",
            " uid\nA",
            "",
            None,
        ),
    ]
    bodies = [
        *(("accounts", body) for body in json_bodies),
        *(("flags", body) for body in csv_bodies),
        *(
            ("enquiries", json.dumps(payload))
            for payload in ([enquiry, {}], [[enquiry], [enquiry]], 3)
        ),
    ]
    return [
        *(
            make_delivered_file(2 * i, kind, body)
            for i, (kind, body) in enumerate(bodies)
        ),
        make_delivered_file(901, "accounts", flat, split="test"),
        make_delivered_file(
            902, "flags", "NAME_CONTRACT_TYPE,uid\nTerm loans,T", split="test"
        ),
        make_delivered_file(903, "accounts", flat, file_name="loud.JSON"),
        make_delivered_file(904, "flags", None, file_name="flags.json"),
    ]


def _generate_split(
    rng: random.Random, n_applicants: int, types: list
) -> dict[str, list[dict]]:
    uids = ["hot", "Hot", "hot ", "", *(f"U{i}" for i in range(n_applicants))]

    def sample_uid(candidates: list[str]) -> str | None:
        return "hot" if rng.random() < 0.35 else rng.choice([*candidates, None])

    def sample_amount() -> float | None:
        typical_amounts = [rng.randrange(8000) / 8 for _ in range(5)]
        return rng.choice([*AMOUNTS, *NON_FINITE, *typical_amounts])

    def sample_row_ids() -> list[int]:
        return rng.sample(range(-50, 50 * n_applicants), 6 * n_applicants)

    accounts = [
        {
            "row_id": row_id,
            "credit_type": rng.choice(types),
            "loan_amount": sample_amount(),
            "amount_overdue": sample_amount(),
            "open_date": rng.choice(DATES),
            "closed_date": rng.choice([rng.choice(DATES), None]),
            "payment_hist_string": rng.choice(HISTORIES),
            "uid": sample_uid(uids[:-8]),
        }
        for row_id in sample_row_ids()
    ]
    enquiries = [
        {
            "row_id": row_id,
            "enquiry_type": rng.choice(types),
            "enquiry_amt": rng.choice([0, -3, 2**33, None, 5000, rng.randrange(10**6)]),
            "enquiry_date": rng.choice(DATES),
            "uid": sample_uid(uids[2:-4]),
        }
        for row_id in sample_row_ids()
    ]
    flags = [
        {
            "uid": uid,
            "name_contract_type": rng.choice(
                ["Revolving loans", "revolving loans", "", None]
            ),
            "target": rng.choice([0, 0, 0, 0, 1, 1, None]),
        }
        for uid in uids
        if uid == "hot" or rng.random() < 0.9
    ]
    return {"accounts": accounts, "enquiries": enquiries, "flags": flags}


def _generate_scores(rng: random.Random) -> list[dict]:
    samplers = {
        "smooth": rng.random,
        "Smooth": lambda: rng.choice([0.0, -0.0, 1.0, 0.5]),
        "on the cuts": lambda: rng.randrange(1001) / 1000,
        "constant": lambda: 0.25,
        None: rng.random,
    }
    rows = [
        {
            "uid": rng.choice(["A", "B", None]),
            "model_name": name,
            "target": rng.choice([0, 0, 1, None]),
            "score": sampler() if rng.random() < 0.9 else rng.choice([None, math.nan]),
        }
        for name, sampler in samplers.items()
        for _ in range(150)
    ]
    single_class_rows = [
        {"model_name": f"only {n}", "target": n, "score": 0.3} for n in (0, 1)
    ]
    return [
        *rows,
        *rows[:20],
        *single_class_rows,
        {"model_name": "unjudged", "score": 0.9},
    ]


def generate_tables() -> dict[str, list[dict]]:
    """Generate all input tables, skewed so that one applicant has over a third of the records."""
    rng = random.Random(7)
    splits = {
        "train": _generate_split(rng, 70, TYPES),
        "test": _generate_split(rng, 25, [*TYPES[4:], "new"]),
    }
    splits["train"]["accounts"] += [
        account(10**12, "U1", credit_type="only unreadable", open_date="n/a"),
        account(10**12 + 1, None, credit_type="only without a uid"),
    ]
    tables = {
        f"{split}_{kind}": rows
        for split in splits
        for kind, rows in splits[split].items()
    }
    return tables | {"input_files": files(), "holdout_scores": _generate_scores(rng)}
