"""Operators: DataFrame-to-DataFrame steps of the warehouse and its reports.

* ``staging``  -- renamed projections of the raw tables and the zip centroid.
* ``marts``    -- customer, product and calendar dimensions, item totals, fact.
* ``reports``  -- delivery rates, RFM metrics/scores/segments, option lists, sketches.
* ``ranking``  -- exact distributed ``ntile`` over a total ordering.
* ``logistics`` -- seller-customer distances, stages of late deliveries.
* ``quality``  -- integrity checks, payment reconciliation, untranslated categories.
"""
