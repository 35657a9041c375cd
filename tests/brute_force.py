"""Row-by-row reference implementations of the order-dependent jobs, used to verify the distributed versions."""

from collections import Counter
from datetime import date


def deduplicate_and_sort(
    rows: list[dict], id_col: str, time_col: str = "made_at"
) -> list[dict]:
    return sorted(
        {row[id_col]: row for row in rows}.values(),
        key=lambda row: (row[time_col], row[id_col]),
    )


def replay_transactions(
    accounts: list[dict], transactions: list[dict], time_col: str = "made_at"
) -> list[tuple]:
    """Return (txn_id, account_id, accepted, balance) for each valid deposit and withdrawal, in order."""
    balances = {account["account_id"]: account["opening"] for account in accounts}
    overdrafts = {
        account["account_id"]: account["overdraft"] or 0 for account in accounts
    }
    results = []
    for row in deduplicate_and_sort(transactions, "txn_id", time_col):
        account_id = row["account_id"]
        amount = row["amount"] or 0
        if (
            row["kind"] in ("deposit", "withdrawal")
            and amount > 0
            and account_id in balances
        ):
            accepted = (
                row["kind"] == "deposit"
                or amount <= balances[account_id] + overdrafts[account_id]
            )
            if accepted:
                balances[account_id] += amount if row["kind"] == "deposit" else -amount
            results.append((row["txn_id"], account_id, accepted, balances[account_id]))
    return results


def compute_monthly_totals(
    accounts: list[dict], transactions: list[dict]
) -> dict[tuple, tuple]:
    """Return (opening, deposited, withdrawn, refused, closing) keyed by account and month."""
    txns_by_id = {row["txn_id"]: row for row in transactions}
    totals = {}
    balances = {account["account_id"]: account["opening"] for account in accounts}
    for txn_id, account_id, accepted, balance in replay_transactions(
        accounts, transactions
    ):
        month = txns_by_id[txn_id]["made_at"].date().replace(day=1)
        delta = balance - balances[account_id]
        opening, deposited, withdrawn, refused, _ = totals.get(
            (account_id, month), (balances[account_id], 0, 0, 0, None)
        )
        deposited, withdrawn, balances[account_id] = (
            deposited + max(delta, 0),
            withdrawn - min(delta, 0),
            balance,
        )
        totals[account_id, month] = (
            opening,
            deposited,
            withdrawn,
            refused + (not accepted),
            balance,
        )
    return totals


def compute_issued_statements(
    accounts: list[dict], transactions: list[dict], closing_dates: list[date]
) -> list[tuple]:
    """Return (account_id, month, closing_date, restated, *totals) for new or changed totals at each closing date."""
    statements, previous = [], {}
    for closing_date in closing_dates:
        eligible_txns = [
            row
            for row in transactions
            if max(row["made_at"], row["received_at"]).date() < closing_date
        ]
        current = compute_monthly_totals(accounts, eligible_txns)
        statements += [
            (*key, closing_date, key in previous, *current[key])
            for key in current
            if current[key] != previous.get(key)
        ]
        previous = current
    return statements


def settle_accounts(accounts: list[dict], transactions: list[dict]) -> list[tuple]:
    """Return (account_id, balance, refused withdrawals, refused transfers) for each account."""
    balances = {account["account_id"]: account["opening"] for account in accounts}
    refused_counts = Counter()
    for row in deduplicate_and_sort(transactions, "txn_id"):
        account_id = row["account_id"]
        kind = row["kind"]
        amount = row["amount"] or 0
        if amount <= 0 or account_id not in balances:
            continue
        if kind == "deposit":
            balances[account_id] += amount
        elif kind == "withdrawal" or (
            kind == "transfer" and row["to_account"] in balances
        ):
            if amount > balances[account_id]:
                refused_counts[account_id, kind] += 1
                continue
            balances[account_id] -= amount
            if kind == "transfer":
                balances[row["to_account"]] += amount
    return [
        (
            key,
            balance,
            refused_counts[key, "withdrawal"],
            refused_counts[key, "transfer"],
        )
        for key, balance in balances.items()
    ]


def apply_requests(
    users: list[dict], requests: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    """Return the final (origin, row_id, username, email) rows, and (request_id, username, found, email) per lookup."""
    table = sorted(
        ("existing", user["user_id"], user["username"], user["email"]) for user in users
    )
    lookup_results = []
    for request in deduplicate_and_sort(requests, "request_id"):
        kind, username = request["kind"], request["username"]
        matches = [row for row in table if username is not None and row[2] == username]
        if kind == "get":
            lookup_results.append(
                (
                    request["request_id"],
                    username,
                    bool(matches),
                    matches[0][3] if matches else None,
                )
            )
        elif kind == "add" and username is not None:
            table.append(("added", request["request_id"], username, request["email"]))
        elif kind == "update":
            table = [
                (*row[:3], request["email"]) if row in matches else row for row in table
            ]
        elif kind == "delete":
            table = [row for row in table if row not in matches]
    return table, lookup_results
