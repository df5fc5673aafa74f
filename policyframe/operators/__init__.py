"""Models of the policy book as DataFrame functions.

* ``staging``   - typed projections of the raw tables
* ``history``   - newest status, status periods, transitions, point-in-time status
* ``portfolio`` - the active book: premiums, claims, coverages, insured segments
* ``marts``     - monthly KPIs, coverage and status tables, dimensions
* ``reports``   - further analyses of the book (cohorts, reconciliation, arrears...)
* ``billing``   - months in force and premiums due
* ``quality``   - declared data checks and the quality report
* ``skew``      - helpers that keep hot keys and copies spread over tasks
* ``frames``    - stacking many frames of one layout
"""
