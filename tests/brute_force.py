"""Brute-force reference implementation of the first three stages, for in-memory tables."""

import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd

COMMERCIAL_DOMAINS = {"postwren.example", "mailfern.example", "inkpost.example"}
MAIL_COLUMNS = ["p_emaildomain", "r_emaildomain"]
AMOUNT_KEYS = (
    [f"card{number}" for number in range(1, 7)] + MAIL_COLUMNS + ["device_type"]
)


def joined(data_dir, split):
    identity_df = pd.read_parquet(f"{data_dir}/{split}_identity.parquet").set_index(
        "transaction_id"
    )
    identity_df.columns = [
        re.sub(r"^id(\d)", r"id_\1", name) for name in identity_df.columns
    ]
    transactions_df = pd.read_parquet(f"{data_dir}/{split}_transaction.parquet")
    df = transactions_df.join(identity_df, on="transaction_id")
    for name in identity_df.select_dtypes(object):
        df[name] = df[name].where(df[name].notna(), None)
    return df.sort_values("transaction_id", ignore_index=True)


def prepared(data_dir, split):
    df = joined(data_dir, split)
    days, seconds = np.divmod(df["transaction_dt"], 86_400)
    return df.assign(day=(days + 6) % 7 + 1, hour=seconds // 3600 + 1)


def numeric_columns(df):
    distinct_counts = df.select_dtypes("number").nunique()
    return list(distinct_counts.index[distinct_counts >= 10])


def redundancy(train_df):
    """Return ``{column: (number of earlier highly correlated columns, is_redundant)}``."""
    candidates = numeric_columns(
        train_df.loc[:, train_df.isna().sum() * 100 <= 85 * len(train_df)]
    )
    is_correlated = train_df[candidates].corr().abs() > 0.85
    results = {}
    for name in candidates:
        earlier_flags = [
            is_redundant
            for other, (_, is_redundant) in results.items()
            if is_correlated.at[other, name]
        ]
        results[name] = (
            len(earlier_flags),
            bool(earlier_flags) and not any(earlier_flags),
        )
    return results


def dropped_columns(train_df):
    sparse_columns = [
        name
        for name in train_df
        if train_df[name].isna().sum() * 100 > 85 * len(train_df)
    ]
    redundant_columns = [
        name for name, (_, is_redundant) in redundancy(train_df).items() if is_redundant
    ]
    return sparse_columns + [
        name for name in redundant_columns if re.fullmatch(r"[cdv]\d+", name)
    ]


def capped(df):
    columns = dict(df.items())
    for name in numeric_columns(df):
        if not name.startswith("transaction_"):
            p1, p99 = np.nanpercentile(df[name], [1, 99])
            columns[name] = (
                df[name]
                .astype(float)
                .clip(p1 - 1.5 * (p99 - p1), p99 + 1.5 * (p99 - p1))
            )
    return pd.DataFrame(columns)


def filled(df):
    string_fill_values = dict.fromkeys(df.select_dtypes(object), "-9999")
    return df.fillna(string_fill_values).fillna(-9999).copy()


def standardized(train_df, df):
    v_columns = [name for name in train_df if re.fullmatch(r"v\d+", name)]
    scale = (
        train_df[v_columns].std(ddof=0).where(train_df[v_columns].nunique() > 1, 1.0)
    )
    return ((df[v_columns] - train_df[v_columns].mean()) / scale).to_numpy()


def principal_components(train_df, df):
    _, _, axes = np.linalg.svd(standardized(train_df, train_df), full_matrices=False)
    return standardized(train_df, df) @ axes[:32].T


def derived_features(df):
    """Compute derived features row by row from a cleaned table sorted by transaction ID."""
    rows = [defaultdict(lambda: "-9999", row) for row in df.to_dict("records")]
    amounts = defaultdict(list)
    for row in rows:
        for key in AMOUNT_KEYS:
            amounts[key, row[key]].append(row["transaction_amt"])
    means = {group: fmean(values) for group, values in amounts.items()}
    device_counts = Counter((row["device_type"], row["device_info"]) for row in rows)
    card_email_counts = Counter((row["card1"], row["p_emaildomain"]) for row in rows)
    card_networks = list(dict.fromkeys(row["card4"] for row in rows))

    def compute_row_features(previous_row, row):
        amount = row["transaction_amt"]
        card = row["card1"]
        address = (row["addr1"], row["addr2"])
        device_tokens = (
            [] if row["device_info"] == "-9999" else row["device_info"].split()
        )
        yield "transaction_id", row["transaction_id"]
        yield "new_is_weekend", int(row["day"] >= 6)
        for key in AMOUNT_KEYS:
            yield f"new_{key}_transaction_count", len(amounts[key, row[key]])
            yield f"new_{key}_transaction_mean", means[key, row[key]]
        yield "new_is_fraud_high_product_cd", int(row["product_cd"] in set("CHR"))
        yield "new_transaction_amt_card1_ratio", amount / (card + 1e-5)
        yield "new_transaction_amt_card4_ratio", amount / (
            card_networks.index(row["card4"]) + 1e-5
        )
        yield "new_device_transaction_count", device_counts[
            row["device_type"], row["device_info"]
        ]
        yield "new_device_info_group", device_tokens[0] if device_tokens else "Unknown"
        yield "new_device_type_flag", int(row["device_type"] == "desktop")
        yield "new_addr_combined", (
            "Unknown" if -9999 in address else "{}_{}".format(*address)
        )
        yield "new_addr1_group", (
            "High Risk" if row["addr1"] in {264, 325} else "Low Risk"
        )
        parts_of_day = ["Night", "Morning", "Afternoon", "Evening"]
        yield "new_hour_group", parts_of_day[int(row["hour"] - 1) // 6]
        for name in MAIL_COLUMNS:
            has_domain = row[name] != "-9999"
            yield f"{name}_provider", (
                row[name].partition(".")[0] if has_domain else "Unknown"
            )
            yield f"{name}_type", (
                "commercial" if row[name] in COMMERCIAL_DOMAINS else "other"
            )
        ratio = amount / card if card else None
        yield "new_transaction_amt_to_card1_ratio", -9999 if card == -9999 else ratio
        yield "new_transaction_dt_diff", row["transaction_dt"] - previous_row[
            "transaction_dt"
        ]
        yield "new_card_email_freq", card_email_counts[card, row["p_emaildomain"]]

    return pd.DataFrame(
        dict(compute_row_features(*pair)) for pair in zip(rows[:1] + rows, rows)
    )


def encoded_columns(train_df, df):
    """Yield ``(source column, new name, encoding, values)`` for one-hot, then frequency columns."""
    categories_by_column = {
        name: sorted(set(train_df[name])) for name in train_df.select_dtypes(object)
    }
    for name, categories in categories_by_column.items():
        for category in categories[1:] if len(categories) <= 20 else []:
            yield name, f"{name}_{category}", "one_hot", [
                value == category for value in df[name]
            ]
    for name, categories in categories_by_column.items():
        if len(categories) > 20:
            counts = Counter(df[name])
            frequencies = [counts[value] / len(df) for value in df[name]]
            yield name, f"{name}_freq", "frequency", frequencies


def auc(labels, scores):
    """Compute ROC AUC by comparing every positive row with every negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
