"""Spark-native inventory costing, receiving and cost-report engine.

The package is a set of pure DataFrame functions grouped by business area:

* ``sources``   - table loading, legacy CSV feed parsing, extracts and archives
* ``functions`` - reusable column expressions (cleaning, CSV splitting, formats)
* ``operators`` - resolvers, accounting sources, inventory interface, receiving
                  interface, cost conversion and routing operators
* ``plans``     - reports and end-to-end runs composed from the operators
* ``streaming`` - incremental runs of the interfaces with Structured Streaming
"""

__version__ = "0.1.0"
