"""Whole jobs over a root of raw tables.

* ``star``      -- ``Star``: the staging relations and marts of one root, built lazily, and their SQL.
* ``tables``    -- jobs returning staging relations and marts.
* ``reports``   -- delivery-rate, RFM, option-list, sketch and data-quality jobs.
* ``warehouse`` -- staging views, stored marts and reports, full warehouse refresh.
* ``modeling``  -- training rows, codes, split, candidates, storage and serving jobs.
"""
