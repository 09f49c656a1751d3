"""The jobs: each builds one result from the tables of a data folder.

``ratings`` - movie and rating reports; ``purchases`` - cleaning and sales
reports of the purchase log; ``series`` - the wide cumulative time series
and what is derived from them; ``models`` - fitted rating models and
forecasts; ``io_jobs`` - round trips through CSV, a database and URLs;
``building_blocks`` - each operator applied to a whole table.
"""
