"""Functions from columns to columns. All of them are built-in expressions and stay in the JVM."""
