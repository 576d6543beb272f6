"""Source field aliases for each feed, and the profiles that control how each sync type reads them."""

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.schema import DEPOSITS, FEEDS, WALLET, WITHDRAWALS

# Group key for user fields, which can appear in records from any feed.
USER_FIELDS = "users"

FieldNames = Mapping[str, Mapping[str, tuple[str, ...]]]

_USER_ID_ALIASES = ("UserId", "userId", "user_id")
_PHONE_ALIASES = ("userPhone", "phone")
_CREATE_TIME_ALIASES = ("createTime", "create_time")
_UPDATE_TIME_ALIASES = ("updateTime", "update_time")

# Case-sensitive aliases used by the upstream exports, per feed and column, in priority order.
FIELD_NAMES: FieldNames = {
    DEPOSITS: {
        "user_id": _USER_ID_ALIASES,
        "username": ("username", "nickName"),
        "phone": _PHONE_ALIASES,
        "amount": ("RechargeAmount", "amount", "rechargeAmount"),
        "status": ("status", "state"),
        "channel": ("channelName", "channel", "Withdraw Payment Channels"),
        "create_time": _CREATE_TIME_ALIASES,
        "update_time": _UPDATE_TIME_ALIASES,
    },
    WITHDRAWALS: {
        "user_id": _USER_ID_ALIASES,
        "username": ("username", "bankName"),
        "phone": _PHONE_ALIASES,
        "amount": ("WithDrawAmount", "withdrawAmount", "amount"),
        "status": (
            "0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed",
            "status",
        ),
        "channel": ("Withdraw Payment Channels", "channel"),
        "create_time": _CREATE_TIME_ALIASES,
        "update_time": _UPDATE_TIME_ALIASES,
    },
    WALLET: {
        "user_id": _USER_ID_ALIASES,
        "username": ("Game Name", "username"),
        "phone": _PHONE_ALIASES,
        "amount": ("changeAfter", "balance"),
        "update_time": _UPDATE_TIME_ALIASES,
    },
    USER_FIELDS: {
        "user_id": _USER_ID_ALIASES,
        "username": ("username", "nickName"),
        "phone": ("userPhone", "phone", "mobile"),
        "update_time": _UPDATE_TIME_ALIASES,
    },
}

TIME_FIELD_NAMES = (*_CREATE_TIME_ALIASES, *_UPDATE_TIME_ALIASES)

# Placeholders that the upstream exports write for null strings.
NULL_STRINGS = ("None", "nan", "NaT")


def get_known_field_names(*feeds: str) -> list[str]:
    """Return every source field name that a sync reads from the given feeds."""
    groups = (FIELD_NAMES[group] for group in (*feeds, USER_FIELDS))
    return sorted(
        {
            alias
            for columns in groups
            for aliases in columns.values()
            for alias in aliases
        }
    )


@dataclass(frozen=True)
class SyncProfile:
    """Settings for how a sync type parses responses and their fields.

    By default, numeric 0 is treated as missing for all but a column's last alias, which drops the
    "under review" status. With `keeps_zero`, it is a valid value for every alias. Setting
    `no_workbook_error` restricts the sync to workbooks. Error pages are quoted in the status line.
    """

    name: str
    field_names: FieldNames
    whole_seconds: bool = True
    keeps_zero: bool = False
    no_workbook_error: str | None = None
    http_error_prefix: str = ""
    quoted_characters: int = 200

    @property
    def workbooks_only(self) -> bool:
        return self.no_workbook_error is not None


def _exclude_field_names(exclusions: Mapping[str, set[str]]) -> FieldNames:
    """Return the field mappings for the groups in `exclusions`, without each group's excluded aliases."""
    return {
        group: {
            column: tuple(alias for alias in aliases if alias not in excluded_aliases)
            for column, aliases in FIELD_NAMES[group].items()
        }
        for group, excluded_aliases in exclusions.items()
    }


# The regular sync accepts both workbooks and JSON, and reads all aliases.
REGULAR_PROFILE = SyncProfile("sync", FIELD_NAMES)

# Historical exports are always workbooks and use a subset of the aliases.
_BACKFILL_EXCLUDED_FIELDS = {"user_id", "create_time", "update_time"}
BACKFILL_PROFILE = SyncProfile(
    "backfill",
    _exclude_field_names(
        {
            **dict.fromkeys(FEEDS, _BACKFILL_EXCLUDED_FIELDS),
            DEPOSITS: _BACKFILL_EXCLUDED_FIELDS | {"Withdraw Payment Channels"},
            USER_FIELDS: set(),
        }
    ),
    no_workbook_error="Response was not an Excel file",
    http_error_prefix="HTTP ",
    quoted_characters=300,
)

# The replace-mode sync reads only the exports' primary field names, preserves fractional seconds
# and does not update users.
_REPLACE_EXCLUDED_FIELDS = _BACKFILL_EXCLUDED_FIELDS | {"phone"}
REPLACE_PROFILE = SyncProfile(
    "replace",
    _exclude_field_names(
        {
            DEPOSITS: _REPLACE_EXCLUDED_FIELDS
            | {"rechargeAmount", "state", "Withdraw Payment Channels"},
            WITHDRAWALS: _REPLACE_EXCLUDED_FIELDS | {"amount"},
            WALLET: _REPLACE_EXCLUDED_FIELDS,
        }
    ),
    whole_seconds=False,
    no_workbook_error="Not Excel (<size> bytes)",
    http_error_prefix="HTTP ",
)
