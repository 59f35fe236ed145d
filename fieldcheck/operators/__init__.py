"""DataFrame-to-DataFrame transformations. They write no data other than checkpoints.

* Ingestion: ``exports``, ``manifest``, ``columns``, ``records``, ``layouts``, ``normalize``
* Validation: ``routing``, ``checks``, ``validation``, ``scoring``
* Cleaning: ``rules``, ``cleaning``, ``passes``, ``audit``, ``corrections``
* Dataset snapshots: ``snapshots``
* Monitoring: ``monitoring``, ``profile``, ``roster``, ``linkage``
* Models fitted on historical fieldwork: ``ranges``, ``imputation``, ``coding``
* Skew-resistant primitives: ``lookup``, ``ranking``
"""
