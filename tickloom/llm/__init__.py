"""Text corpus preparation for language-model training: filtering, deduplication, encoding and archiving.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns may have any name and
are ignored, or passed through by operators that return input rows. The rest of the library does not depend on
this package.
"""

import sys

from tickloom.plans.parallel import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])
