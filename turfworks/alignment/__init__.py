"""Process request sheets for zip reassignments, new territories, new reps and new managers.

Request *rows* are the sheet records, ordered by ``seq``. A row may contain a skill request
(``territory``, ``employee_add``, ``skills_replace``, ``except_codes``), a zip request (``zip``,
``town``), both or neither.
"""
