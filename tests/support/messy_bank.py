"""Generate a small bank dataset with frequent data quality issues and edge cases.

All names, numbers and malformed lines are synthetic. Keys and timestamps have low cardinality,
so ties, duplicates, overlaps and exact boundary values are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tellerhouse import model
from tellerhouse.model import OPEN_END, Dimension
from tests.support.workbooks import make_workbook

SECOND = timedelta(seconds=1)
LAST_DAY = datetime(2024, 2, 28)
DELIVERY_DAYS = [datetime(2024, 2, 29), datetime(2024, 3, 1), datetime(2024, 3, 2)]

DIMENSION_KEYS = {
    "cards": [f"C{n}" for n in range(14)],
    "accounts": [f"A{n}" for n in range(12)],
    "clients": [f"0{n}" for n in range(30)],
    "terminals": ["T1", "T2", "T3", "T4", "t4", "500", "007", "T8"],
}
PASSPORTS = [f"P {n}" for n in range(40)]
EXPIRY_DATES = [
    None,
    *[date(2024, 2, day) for day in (14, 21, 22, 28, 29)],
    date(2024, 3, 29),
]
ATTRIBUTE_VALUES = {
    "account_num": DIMENSION_KEYS["accounts"],
    "client": [*DIMENSION_KEYS["clients"][:8], "unknown"],
    "valid_to": [*EXPIRY_DATES, date(2024, 3, 30)],
    "last_name": ["Ёлкин", "ёлкин", "Ёлкина", "Елкин", "лкин", "Ёклин", "Я", "Ю", ""],
    "first_name": ["Ада", "АДА", "Ива"],
    "patronymic": ["", "Ивовна"],
    "date_of_birth": [date(1900, 1, 1), date(1980, 5, 5)],
    "passport_num": [*PASSPORTS, ""],
    "passport_valid_to": EXPIRY_DATES,
    "phone": [*[f"+0 {n}" for n in range(150)], *["", "+0 000 000-00-00"] * 20],
    "terminal_type": ["ATM", "POS"],
    "terminal_city": ["Ах", "Ах", "ах", "Ох"],
    "terminal_address": ["ул. Первая & <1>"],
}
PADDING = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}"]
MALFORMED_LINES = [
    "",
    " \t",
    "id;time;amount;card;type;result;terminal",
    "1;2024-02-30 10:00:00;1,00;C1;PAYMENT;SUCCESS;T1",
    "1;2024-02-28 10:00:00;1 000,00;C1;PAYMENT;SUCCESS;T1",
    "1;2024-02-28 10:00:00;1,00;C1;PAYMENT;SUCCESS",
    "1;2024-02-28 10:00:00;1,00;C1;PAYMENT;SUCCESS;T1;",
    f"1;2024-02-28 10:00:00;1,00;C1;PAYMENT;SUCCESS;{'T' * 2000}",
    '"1";"2024-02-28 10:00:00.5";"1.005";"C1";"PAY;MENT";"SAID ""NO""";""',
]


class MessyBank:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.histories = {
            dimension: self._history(dimension) for dimension in model.DIMENSIONS
        }
        account_holders = [
            row
            for row in self.histories[model.CLIENTS]
            if row[0] in ATTRIBUTE_VALUES["client"]
        ]
        self.passports_in_use = [row[5] for row in account_holders]

    def tables(self) -> dict[str, list[tuple]]:
        loaded_days = [datetime(2024, 2, day) for day in (14, 21, 22, 27)] + [LAST_DAY]
        transactions = [
            row for day in loaded_days for row in self._day_of_transactions(day)
        ]
        return {
            **{d.history_table: rows for d, rows in self.histories.items()},
            **{d.source_table: self._source(d) for d in model.DATABASE_DIMENSIONS},
            model.TRANSACTIONS: transactions,
            model.BLACKLIST: self._repeated([self._listing() for _ in range(10)]),
            model.FRAUD_REVIEWS: self._verdicts(transactions),
            model.LINES: self._lines(transactions),
            model.WORKBOOKS: self._workbooks(),
            model.RECEIPTS: self._receipts(),
        }

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _nullable(self, *values, probability: float = 0.04) -> tuple:
        return tuple(None if self._chance(probability) else value for value in values)

    def _repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + [row for row in rows if self._chance(0.07)]

    def _padded(self, value):
        if not isinstance(value, str):
            return value
        return self.random.choice(PADDING) + value + self.random.choice(PADDING)

    def _near(self, midnight: datetime) -> datetime:
        """Return a random timestamp near midnight, in five-minute steps with occasional jitter."""
        jitter = self.random.choice([0, 0, 0, 0, 0, 1, -1, 0.5])
        return midnight + timedelta(
            minutes=5 * self.random.randint(-16, 20), seconds=jitter
        )

    def _day_of_transactions(self, midnight: datetime) -> list[tuple]:
        choice = self.random.choice
        cards = [*DIMENSION_KEYS["cards"], *["C0"] * 7, "unknown"]
        terminals = [*DIMENSION_KEYS["terminals"], *["T1"] * 4, "unknown"]
        operation_types = ["WITHDRAW", "WITHDRAW", "PAYMENT", "DEPOSIT", "withdraw"]
        rows = [
            (
                self._near(midnight),
                choice(cards),
                choice(operation_types),
                choice([-5, 0, 10, 25]),
                result,
            )
            for result in ["SUCCESS", "SUCCESS", "REJECT"] * 25
        ]
        for _ in range(8):
            start, card, interval_seconds = (
                self._near(midnight),
                choice([*cards, None]),
                choice([0, 60, 400, 401]),
            )
            n_rejects = choice([2, 3, 3, 4])
            for n, result in enumerate(["REJECT"] * n_rejects + ["SUCCESS"]):
                rows.append(
                    (
                        start + n * interval_seconds * SECOND,
                        card,
                        "WITHDRAW",
                        900 - 100 * n,
                        result,
                    )
                )
        first_id = self.random.randrange(400)
        transactions = [
            (
                f"{first_id + n:04}",
                timestamp,
                card,
                operation_type,
                Decimal(amount),
                result,
                choice(terminals),
            )
            for n, (timestamp, card, operation_type, amount, result) in enumerate(rows)
        ]
        return self._repeated(
            [self._nullable(*row, probability=0.02) for row in transactions]
        )

    def _attributes(self, dimension: Dimension) -> tuple:
        return self._nullable(
            *[
                self.random.choice(ATTRIBUTE_VALUES[name])
                for name in dimension.attributes
            ]
        )

    def _history(self, dimension: Dimension) -> list[tuple]:
        change_days = [datetime(2024, 2, day) for day in (14, 15, 21, 27, 28)]
        rows = []
        for key in [*DIMENSION_KEYS[dimension.name][:-1], "", None]:
            n_changes = self.random.choice([0, 0, 1, 2, 6])
            start_times = [
                self._near(self.random.choice(change_days)) for _ in range(n_changes)
            ]
            start_times = sorted([*start_times, datetime(2020, 1, 1)])
            attributes = self._attributes(dimension)
            for start, end in zip(
                start_times,
                [*(next_start - SECOND for next_start in start_times[1:]), OPEN_END],
            ):
                if self._chance(0.15):
                    end = self.random.choice(
                        [OPEN_END, end + SECOND, end - SECOND, start - SECOND]
                    )
                attributes = (
                    attributes if self._chance(0.2) else self._attributes(dimension)
                )
                rows.append(
                    (key, *attributes, *self._nullable(start, end), self._chance(0.15))
                )
        return self._repeated(rows)

    def _source(self, dimension: Dimension) -> list[tuple]:
        latest_attributes = {row[0]: row[1:-3] for row in self.histories[dimension]}
        rows = []
        for key in [*DIMENSION_KEYS[dimension.name], "", None, "K" * 51]:
            updated_at = self._near(self.random.choice([LAST_DAY, *DELIVERY_DAYS]))
            for _ in range(self.random.choice([0, 1, 1, 1, 1, 2, 4])):
                is_unchanged = key in latest_attributes and self._chance(0.4)
                attributes = (
                    latest_attributes[key]
                    if is_unchanged
                    else self._attributes(dimension)
                )
                updated_at += self.random.choice([0, 1, 60]) * SECOND
                audit_timestamps = self._nullable(
                    updated_at - SECOND, updated_at, probability=0.2
                )
                rows.append((*map(self._padded, (key, *attributes)), *audit_timestamps))
        oversized_key_row = ("L" * 51, *rows[0][1:-1], DELIVERY_DAYS[0])
        return [*self._repeated(rows), oversized_key_row]

    def _listing(self) -> tuple:
        entry_date = date(2024, 2, self.random.choice([1, 1, 14, 21, 28, 29]))
        return self._nullable(
            self.random.choice(self.passports_in_use), entry_date, probability=0.1
        )

    def _verdicts(self, transactions: list[tuple]) -> list[tuple]:
        delays = [
            -SECOND,
            0 * SECOND,
            5000.5 * SECOND,
            timedelta(7),
            timedelta(7) + SECOND,
        ]
        timestamps_by_id = {
            row[0]: row[1]
            for row in transactions
            if row[0] and row[1] and self._chance(0.3)
        }
        return [
            (trans_id, timestamp + self.random.choice(delays), self._chance(0.2))
            for trans_id, timestamp in (
                timestamps_by_id | {"unknown": LAST_DAY}
            ).items()
        ]

    def _lines(self, loaded_rows: list[tuple]) -> list[tuple]:
        files = {
            "in/transactions_latest.txt": loaded_rows[:3],
            "in/x_01032024.txt": loaded_rows[:3],
        }
        for day in DELIVERY_DAYS:
            late_rows = self._day_of_transactions(day - timedelta(1))[::5]
            files[f"in/a/transactions_{day:%d%m%Y}.txt"] = self._day_of_transactions(
                day
            )
            files[f"in/b c/daily_transactions_{day:%d%m%Y}.csv"] = (
                late_rows + loaded_rows[::40]
            )
        rows = []
        for path, transactions in files.items():
            lines = [
                "\N{BYTE ORDER MARK}header",
                *map(self._line, transactions),
                *MALFORMED_LINES,
            ]
            rows += [
                (path, line_no, line) for line_no, line in enumerate(lines, start=1)
            ]
        return rows

    def _line(self, transaction: tuple) -> str:
        trans_id, timestamp, card, operation_type, amount, result, terminal = (
            transaction
        )
        amount = (
            None
            if amount is None
            else f"{amount:.2f}".replace(".", self.random.choice(",."))
        )
        fields = (trans_id, timestamp, amount, card, operation_type, result, terminal)
        return ";".join(self._padded(str(field or "")) for field in fields)

    def _workbooks(self) -> list[tuple]:
        files = {
            "in/late/terminals_01032024.xlsx": make_workbook([("T1",)])[:200],
            "in/a/upload_passport_blacklist_02032024.xlsx": b"",
            "in/a/terminals_28022024.xlsx.backup": make_workbook([("T1",)]),
            "in/a/TERMINALS_02032024.xlsx": make_workbook([("T1",)]),
        }
        snapshot = {
            key: self._attributes(model.TERMINALS)
            for key in DIMENSION_KEYS["terminals"]
        }
        for day in DELIVERY_DAYS:
            for branch in ("a", "b c"):
                snapshot[self.random.choice(DIMENSION_KEYS["terminals"])] = (
                    self._attributes(model.TERMINALS)
                )
                terminals = [
                    (500 if key == "500" else self._padded(key), *attributes, "extra")
                    for key, attributes in snapshot.items()
                    if self._chance(0.55)
                ]
                invalid_rows = [(), (None, "POS"), ("T9", "TOO LONG")]
                files[f"in/{branch}/terminals_{day:%d%m%Y}.xlsx"] = make_workbook(
                    terminals + invalid_rows
                )
                blacklist_rows = [self._listing_cells() for _ in range(8)]
                blacklist_rows += [("soon", "P 1"), (1, "P" * 21)]
                files[f"in/{branch}/passport_blacklist_{day:%d%m%Y}.xlsx"] = (
                    make_workbook(blacklist_rows)
                )
        return [
            (path, self._near(DELIVERY_DAYS[-1]), content)
            for path, content in files.items()
        ]

    def _receipts(self) -> list[tuple]:
        path_templates = [
            "a/terminals_{}.xlsx",
            "a/more_terminals_{}.xlsx",
            "gone/terminals_{}.xlsx",
        ]
        path_templates += [
            "a/transactions_{}.txt",
            "a/TERMINALS_{}.xlsx",
            "a/transactions_{} (1).txt",
        ]
        uploads = [
            (
                f"in/{template.format(f'{day:%d%m%Y}')}",
                self._near(day + timedelta(hours=30)),
            )
            for day in (LAST_DAY - timedelta(days_ago) for days_ago in range(10))
            for template in path_templates * 2
            if self._chance(0.35)
        ]
        return [(receipt_id, *upload) for receipt_id, upload in enumerate(uploads)]

    def _listing_cells(self) -> tuple:
        passport, entry_date = self._listing()
        if entry_date:
            excel_serial = (entry_date - date(1899, 12, 30)).days
            entry_date = self.random.choice(
                [excel_serial, excel_serial + 0.75, entry_date.isoformat()]
            )
        return entry_date, self._padded(passport)
