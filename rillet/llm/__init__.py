"""Operators that prepare text corpora for language-model training.

Each module is one operator with its own general interface; ``queries``
applies them to the recorded tables. Nothing else in the library imports this
package.
"""
