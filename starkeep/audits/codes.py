"""Error codes reported by the audits.

Dimension version audits use consecutive codes starting at their base code, in dimension order.
The orphan audit does the same in the order of the fact table's foreign keys.
"""

MISSING_TABLE = 51001
DUPLICATE_CURRENT = 51010
DUPLICATE_FACT = 51013
DUPLICATE_LEDGER_ROW = 51014
INVALID_INTERVAL = 51020
OVERLAP = 51023
ORPHAN = 51030
INELIGIBLE_SALESPERSON = 51040
UNCOVERED_CUSTOMER = 51041
UNCOVERED_PRODUCT = 51042
UNSTABLE_RERUN = 51050
