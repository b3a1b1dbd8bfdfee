"""Operations that prepare text corpora for language-model training.

Every operator takes a ``documents`` table (``doc_id``, ``text`` and any other
columns) and works on whole texts.  Nothing else in the library imports this
package, so it can be left out of an installation.
"""
