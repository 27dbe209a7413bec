"""Jobs that turn raw documents, pages and conversations into training data.

Each module holds one operator with a general interface; `jobs` applies them
to stored tables. Texts are always read whole. Operators choose the columns
they read by name and leave every other column of their input alone.
"""
