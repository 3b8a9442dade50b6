"""HTML message rendering as Spark expressions.

A template is text with ``{name}`` placeholders. Rendering turns it into a
``concat`` of literals and HTML-escaped, NULL-safe columns, so a body is
built by one projection in the JVM. Item lists are rendered with
``transform`` and ``array_join`` over each digest's ``items`` array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import html_escape

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")

# How the confirmation messages show an item, per message kind.
SIP_SINGLE_ITEM = "<div><p>{scheme}<br>Instalment: ₹{amount}<br>First due: {start_date}</p></div>"
SIP_MULTI_ITEM = "<div><p>{item_no}. {scheme}<br>Instalment: ₹{amount}<br>First due: {start_date}</p></div>"
LUMPSUM_ITEM = "<div><p>{item_no}. {scheme}<br>Invested: ₹{amount}</p></div>"


@dataclass(frozen=True)
class MessageTemplate:
    """Greeting, introduction, closing and signature around the item list."""

    greeting: str = "Dear {investor},"
    intro: str = ("This message confirms the mutual fund transactions listed below, "
                  "as recorded by your distributor.")
    closing: str = ("Please contact your distributor if any detail looks wrong. "
                    "Thank you for investing with us.")
    signature: str = "Your distributor"

    def wrap(self) -> str:
        return ('<div dir="ltr"><p>' + self.greeting + "</p><p>" + self.intro + "</p>"
                "{items}<p>" + self.closing + "</p><p>Regards,<br>" + self.signature
                + "</p></div>")


DEFAULT_TEMPLATE = MessageTemplate()


def render_template(template: str, fields: dict[str, Column], raw: frozenset[str] = frozenset()
                    ) -> Column:
    """Fill ``{name}`` placeholders with escaped field values (NULL as empty text).

    Names in ``raw`` are inserted as they are; they must already be HTML.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        value = F.coalesce(fields[name].cast("string"), F.lit(""))
        parts.append(value if name in raw else html_escape(value))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def concat_item_lines(items: Column, item_template: str) -> Column:
    """Render every element of an ``items`` array and join the fragments in order."""
    def one(x: Column) -> Column:
        return render_template(item_template, {"item_no": x["item_no"], "scheme": x["scheme"],
                                               "start_date": x["start_date"],
                                               "amount": x["amount"]})
    return F.array_join(F.transform(items, one), "")


def render_single_sip(items: Column) -> Column:
    """The one unnumbered item of a single-SIP confirmation."""
    return concat_item_lines(items, SIP_SINGLE_ITEM)


def render_multi_sip(items: Column) -> Column:
    """Numbered items of a multi-SIP confirmation."""
    return concat_item_lines(items, SIP_MULTI_ITEM)


def render_lumpsum(items: Column) -> Column:
    """Numbered lump-sum items, numbered even when there is one; no date."""
    return concat_item_lines(items, LUMPSUM_ITEM)


def render_body(kind: Column, items: Column, fields: dict[str, Column],
                template: MessageTemplate = DEFAULT_TEMPLATE) -> Column:
    """A whole HTML body: greeting, the kind's item list, closing and signature."""
    item_html = (F.when(kind == "sip_single", render_single_sip(items))
                 .when(kind == "sip_multi", render_multi_sip(items))
                 .otherwise(render_lumpsum(items)))
    return render_template(template.wrap(), {**fields, "items": item_html},
                           raw=frozenset({"items"}))
