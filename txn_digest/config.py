"""Run parameters and report layouts."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from decimal import Decimal

from .functions.render import DEFAULT_TEMPLATE, MessageTemplate

# Portal text that the digests test for or print, exactly as the portal and
# the mail subjects spell it.
PURCHASE_TYPE = "Purchase (PIP)"
PURCHASE_TYPES = ("Purchase (PIP)", "Additional Purchase")
SIP_SUBJECT = "Mutual Fund SIP Transaction Confirmation"
LUMPSUM_SUBJECT = "Mutual Fund Lumpsum Transaction Confirmation"
CONTENT_TYPE = "text/html"
LIVE_SIP_STATUSES = ("Registered", "Active")
CLOSED_SIP_STATUSES = ("Cancelled", "Rejected")

# The example run used when a caller names none: a Monday morning inside the
# period that the sample exports cover.
EXAMPLE_AS_OF = datetime(2024, 4, 15, 10, 30, 0)
EXAMPLE_FILES_AS_OF = datetime(2024, 6, 20, 9, 0, 0)
EXAMPLE_FIRST_AS_OF = datetime(2024, 1, 8, 9, 0, 0)
EXAMPLE_LAST_AS_OF = datetime(2024, 6, 30, 9, 0, 0)
EXAMPLE_FIRST_DAY = date(2024, 1, 1)
EXAMPLE_LAST_DAY = date(2024, 6, 30)
EXAMPLE_MONTH = date(2024, 4, 1)
EXAMPLE_HORIZON = date(2024, 12, 31)


@dataclass(frozen=True)
class RunConfig:
    """One confirmation run.

    ``days`` is the look-back of both windows; ``minimum`` the per-row lump-sum
    threshold; ``purchase_types`` the accepted lump-sum transaction types.
    ``compat`` selects compatibility mode: grouping by name only, blank client
    codes matching each other, blank lump-sum text filled with ``0`` and the
    first-row zero guard, for outputs that must match earlier mail runs. ``template``
    is the firm's wording around the items.
    """

    as_of: datetime = EXAMPLE_AS_OF
    days: int = 7
    minimum: Decimal = Decimal("10000")
    purchase_types: tuple[str, ...] = (PURCHASE_TYPE,)
    compat: bool = False
    template: MessageTemplate = DEFAULT_TEMPLATE

    @property
    def run_date(self) -> date:
        return self.as_of.date()


@dataclass(frozen=True)
class Schedule:
    """Weekly runs at ``first_as_of + k * every_days`` while not after ``last_as_of``."""

    first_as_of: datetime
    last_as_of: datetime
    every_days: int = 7

    @classmethod
    def single(cls, as_of: datetime) -> "Schedule":
        return cls(as_of, as_of)

    @property
    def n_runs(self) -> int:
        if self.last_as_of < self.first_as_of:
            return 0
        return (self.last_as_of - self.first_as_of) // timedelta(days=self.every_days) + 1

    def as_of(self, k: int) -> datetime:
        return self.first_as_of + timedelta(days=self.every_days * k)

    def run_dates(self) -> list[date]:
        return [self.as_of(k).date() for k in range(self.n_runs)]


@dataclass(frozen=True)
class ReportLayout:
    """Where a portal export keeps its header and data lines (0-based lines).

    Data lines run from ``header_line + 1`` up to ``n_rows - footer_lines - 1``;
    ``dropped_lines`` removes fixed positions as well. ``columns`` maps portal
    header text to canonical names; ``required`` lists the headers a file must
    carry to be decoded.
    """

    report: str
    header_line: int
    footer_lines: int
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    dropped_lines: tuple[int, ...] = field(default=())


CLIENT_MASTER_LAYOUT = ReportLayout(
    report="client_master", header_line=1, footer_lines=2,
    columns=(("Client Code (UCC)", "ucc"), ("Investor", "investor"), ("E-Mail ID", "email")),
    required=("Client Code (UCC)", "Investor", "E-Mail ID"),
)
LUMPSUM_LAYOUT = ReportLayout(
    report="lumpsum", header_line=2, footer_lines=5,
    columns=(("Client Code ( UCC )", "ucc"), ("Investor", "investor"), ("Scheme", "scheme"),
             ("Investment Amt", "investment_amt"), ("Transaction Date", "txn_date"),
             ("Transaction Type", "txn_type")),
    required=("Client Code ( UCC )", "Investor", "Scheme", "Investment Amt", "Transaction Date"),
)
# Earlier mail runs left out the second data line of every client master.
COMPAT_MASTER_LAYOUT = replace(CLIENT_MASTER_LAYOUT, dropped_lines=(3,))
SIP_LAYOUT = ReportLayout(
    report="sip", header_line=1, footer_lines=1,
    columns=(("UCC", "ucc"), ("Scheme", "scheme"), ("Installment Amt", "installment_amt"),
             ("SIP Submission Date", "submission_date"), ("SIP Start Date", "start_date")),
    required=("UCC", "Scheme", "Installment Amt", "SIP Submission Date", "SIP Start Date"),
)
LAYOUTS = {layout.report: layout for layout in (CLIENT_MASTER_LAYOUT, LUMPSUM_LAYOUT, SIP_LAYOUT)}

# Path markers that classify an export, tested in this order; other files are SIP reports.
REPORT_MARKERS = (("ActiveTrading", "client_master"), ("Lumpsum_Report", "lumpsum"))
DEFAULT_REPORT = "sip"
