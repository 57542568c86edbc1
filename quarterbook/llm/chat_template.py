"""Chat template for formatting conversation turns as training text and parsing them back."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped to prevent turn injection: the three markers and the ``reserved`` strings get a
    backslash after their first character, and backslashes are doubled. The loss mask covers ``trained_role`` text.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more, and hold no backslash."
            )
        for marker, control in product(
            (self.turn_start, self.role_end, self.turn_end), controls
        ):
            if _overlaps(marker, control) or _overlaps(control, marker):
                raise ValueError(
                    f"{marker!r} overlaps {control!r}, so a text next to it could complete one of them."
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings, which only the template may emit unescaped."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """Escape control strings and backslashes. Null is treated as an empty string."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), rf"(?s)(?=\\|{control_pattern}).", r"$0\\"
        )

    def unescape(self, escaped: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")

    def heading(self, role: Column | str) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_loss_text(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
        texts = F.transform(
            loss_spans,
            lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
        )
        return F.array_join(F.transform(texts, lambda text: self.unescape(text)), "")


def _overlaps(first: str, second: str) -> bool:
    """Return whether an occurrence of ``second`` can start inside ``first``."""
    return (first != second and second in first) or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )
