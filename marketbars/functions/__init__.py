"""Column expressions shared by the operators."""

from marketbars.functions.change import pct_change
from marketbars.functions.keys import key_text, record_key
from marketbars.functions.parsing import (folder_day, is_csv_path, load_stamp, month_start,
                                          parse_date, parse_time, valid_date_text,
                                          valid_month_text, valid_time_text)

__all__ = ["pct_change", "key_text", "record_key", "folder_day", "is_csv_path", "load_stamp",
           "month_start", "parse_date", "parse_time", "valid_date_text", "valid_month_text",
           "valid_time_text"]
